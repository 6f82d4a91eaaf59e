"""Document likelihood: exact base scores, gradients, and what the network learns."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import language_model as lm


def base_scores(rows):
    """Token counts and the score from smoothed counts, straight from their definition."""
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(t for _, text, learn in rows if learn for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    for key, text, _ in rows:
        found = tokens(text)
        yield key, len(found), sum(counts[t] > 0 for t in found), total, sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in found
        )


def test_counts_and_base_scores_match_their_definition(spark):
    texts = ["a b a", None, "", "  \t lead and\x0btrail \r\n", "Ünï CODE Code x", "a b a", "new words only", "x" * 5000, "word " * 3000]
    rows = [(i, text, i % 3 != 1) for i, text in enumerate(texts)] + [(0, "a b a", True), (None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("n_tokens", F.lit("clash"))
    found = lm.likelihood(docs, F.col("learn")).collect()
    expected = Counter((k, n, known, total, round(base, 6)) for k, n, known, total, base in base_scores(rows))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = lm.likelihood(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert lm.likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_order_of_words_is_learned(spark):
    """Texts in which every word says which comes next are likelier than their counts alone suggest."""
    ring = ["one", "two", "three", "four", "five", "six"]
    text = lambda start: " ".join(ring[(start + i) % 6] for i in range(200))
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    scores = lm.likelihood(docs, F.col("doc_id") % 5 != 1).filter("not learned").agg(F.avg("score"), F.avg("base_score")).first()
    assert scores[0] > 0.7 * scores[1]


@pytest.mark.parametrize("name", ["input", "state", "class", "class_bias", "word", "word_bias"])
def test_gradients_match_differences(name):
    rng = np.random.default_rng(3)
    size = lm._CODES
    totals = np.stack([rng.integers(1, 99, size), np.ones(size)]).astype(float)
    weights = {k: w + rng.normal(0, 0.1, w.shape) for k, w in lm.first_weights(totals).items()}
    # One text per lane, so that the whole window's loss is what log_likelihood gives.
    codes = rng.integers(1, size, (12, 3))
    codes[-1] = 0
    flat, sizes = codes.T.ravel(), np.array([12, 12, 12])
    before = np.vstack([np.zeros((1, 3), int), codes[:-1]])
    opening = np.arange(12)[:, None] + np.zeros((1, 3), int) == 0
    slopes, _ = lm.gradients(weights, before, opening, codes, np.ones((12, 3), bool), np.zeros((3, lm._HIDDEN)))
    place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
    losses = []
    for step in (1e-2, -1e-2):
        weights[name][place] += step
        losses.append(-lm.log_likelihood(weights, flat, sizes).sum() / 36)
        weights[name][place] -= step
    assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slopes[name][place], rel=0.02)


def test_windows_read_every_token_once_and_in_order():
    sizes = np.array([1, 700, 3, 90, 90, 1, 250])
    seen: dict[int, list[int]] = {}
    for places, valid in lm.windows(sizes, 3):
        for lane in range(places.shape[1]):
            seen.setdefault(lane, []).extend(places[valid[:, lane], lane].tolist())
    read = [place for lane in seen.values() for place in lane]
    assert sorted(read) == list(range(sizes.sum()))
    ends = set(np.cumsum(sizes) - 1)
    assert all(b == a + 1 or a in ends for lane in seen.values() for a, b in zip(lane, lane[1:]))
