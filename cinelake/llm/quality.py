"""Document quality from attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded on its own, gated
attention weighs the passages, and the weighted sum of their encodings gives
the document's score.  Only documents carry labels; the attention weights are
learned from them, so a document with one stretch of junk can be told from a
clean one.  The model reads nothing but the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import read_table

#: Words per passage; the last passage of a text may be shorter.
PASSAGE_WORDS = 60
#: The model is fitted on at most about this many labelled documents.
MAX_LABELLED = 6_000
#: Documents at or above this score count as good.
GOOD_SCORE = 0.3

# Bytes that stand for themselves in a passage's profile: ASCII punctuation.
# All other bytes fall into the classes below.
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = np.zeros(256, np.intp)
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[128:] = 4
_CLASSES[list(_PUNCTUATION)] = np.arange(5, 5 + len(_PUNCTUATION))
_FEATURES = 5 + len(_PUNCTUATION) + 4
_HIDDEN = 24


@dataclass
class PassageModel:
    """Weights of the encoder, the gated attention and the document's score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of the documents whose passages begin at ``starts``."""
        return _forward(self.weights, (passages - self.mean) / self.scale, starts)["score"]


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones.

    Columns: ``doc_id``, ``held_out`` (the label was kept from training),
    ``score`` from 0 to 1 and ``predicted`` (1 if the score is at least 0.3).
    """
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    model = fit(docs, labels.filter(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that training never sees; false for a null id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", max_labelled: int = MAX_LABELLED,
) -> PassageModel:
    """A model from the labelled documents among ``docs``.

    At most about ``max_labelled`` labels are used, picked by a hash of the id;
    their passages' profiles are all that reaches the Spark driver.  Rows with
    a null id or label are ignored.  Without any label, or with labels of one
    kind, the model gives every text the score of that kind (0.5 if none).
    """
    known = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")).dropna()
    known = known.groupBy("_id").agg(F.max("_label").alias("_label"))
    every = max(1, -(-known.count() // max_labelled))
    picked = known.filter(F.pmod(F.xxhash64("_id"), F.lit(every)) == 0)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))

    @F.pandas_udf("binary")
    def profiles(values: pd.Series) -> pd.Series:
        return values.map(lambda text: passage_profiles(text).tobytes())

    # The picked labels are bounded above, so every executor can hold them.
    rows = texts.join(F.broadcast(picked), "_id").select("_id", "_label", profiles("_text").alias("bag"))
    bags = rows.toPandas().sort_values(["_id", "bag"])
    return _train([np.frombuffer(b, np.float32).reshape(-1, _FEATURES) for b in bags["bag"]], bags["_label"].to_numpy())


def score(text: Column | str, model: PassageModel) -> Column:
    """The model's score for a text column, over all passages; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for first in range(0, len(texts), 512):
            bags = [passage_profiles(t) for t in texts[first : first + 512]]
            starts = np.cumsum([0, *map(len, bags[:-1])])
            out[first : first + len(bags)] = model.score(np.concatenate(bags), starts)
        return pd.Series(out)

    return scored(text)


def passage_profiles(text: str | None) -> np.ndarray:
    """One row of numbers per passage of the text; an empty text has one empty passage.

    A row holds the shares of byte classes, and of words: how many are
    distinct, how long they are, how many follow an equal one, and how full
    the passage is.
    """
    words = (text or "").encode().split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), _FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        part = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer(b" ".join(part), np.uint8)
        classes = np.bincount(_CLASSES[data], minlength=_FEATURES - 4)
        row[:-4] = np.sqrt(classes / len(data))
        repeats = sum(map(bytes.__eq__, part, part[1:]))
        row[-4:] = len(set(part)) / len(part), np.log(len(data) / len(part)), repeats / len(part), len(part) / PASSAGE_WORDS
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, attention and scores of documents whose passages begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(x)))
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    logits = (view * gate) @ w["attend"]
    weight = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    pooled = np.add.reduceat(weight[:, None] * code, starts, axis=0)
    return {
        "sizes": sizes, "code": code, "view": view, "gate": gate, "weight": weight, "pooled": pooled,
        "score": _sigmoid(pooled @ w["out"] + w["out_bias"]),
    }


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    f = _forward(w, x, starts)
    error = (f["score"] - labels) / len(labels)
    pooled = np.repeat(error[:, None] * w["out"], f["sizes"], axis=0)
    gain = (pooled * f["code"]).sum(axis=1)
    logits = f["weight"] * (gain - np.repeat(np.add.reduceat(f["weight"] * gain, starts), f["sizes"]))
    product = logits[:, None] * w["attend"]
    view = product * f["gate"] * (1 - f["view"] ** 2)
    gate = product * f["view"] * f["gate"] * (1 - f["gate"])
    code = f["weight"][:, None] * pooled + view @ w["view"].T + gate @ w["gate"].T
    inner = code * (1 - f["code"] ** 2)
    return {
        "encode": x.T @ inner, "encode_bias": inner.sum(axis=0), "view": f["code"].T @ view, "gate": f["code"].T @ gate,
        "attend": (f["view"] * f["gate"]).T @ logits, "out": f["pooled"].T @ error, "out_bias": error.sum(),
    }


def _train(bags: list[np.ndarray], labels: np.ndarray, rounds: int = 60, batch: int = 64, step: float = 0.01) -> PassageModel:
    """Fits the weights by Adam over shuffled batches; the same bags give the same model."""
    rng = np.random.default_rng(11)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    w = {
        "encode": draw(_FEATURES, _HIDDEN), "encode_bias": np.zeros(_HIDDEN), "view": draw(_HIDDEN, _HIDDEN),
        "gate": draw(_HIDDEN, _HIDDEN), "attend": draw(_HIDDEN), "out": draw(_HIDDEN), "out_bias": np.zeros(()),
    }
    if len(set(labels)) < 2:
        known = float(labels[0]) if len(labels) else 0.5
        w |= {"out": np.zeros(_HIDDEN), "out_bias": np.array(60 * known - 30)}
        return PassageModel(np.zeros(_FEATURES), np.ones(_FEATURES), w)
    every = np.concatenate(bags)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 0.01
    bags = [(bag - mean) / scale for bag in bags]
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    count = 0
    for turn in range(rounds):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            starts = np.cumsum([0, *(len(bags[i]) for i in rows[:-1])])
            gradients = _gradients(w, np.concatenate([bags[i] for i in rows]), starts, labels[rows])
            count += 1
            for k, g in gradients.items():
                g = g + 1e-4 * w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                pace = step * (1 - turn / rounds) / (1 - 0.9**count)
                w[k] = w[k] - pace * first[k] / (np.sqrt(second[k] / (1 - 0.999**count)) + 1e-8)
    return PassageModel(mean, scale, w)
