"""Token groups of two tokenizers against a walk over both."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"

# Texts made up for the test: names of special tokens, marks that pieces read as spaces, other scripts.
TEXTS = [
    "Plain words, and 12345 numbers.", None, "", " ", "  two  spaces\n\nand lines\t", "<|endoftext|> <s> </s> <unk>", "a▁b", "naïve café 漢字 🙂 ok",
    "no_spaces_at_all_" * 40, "Plain words, and 12345 numbers.", "\x00\x01 control", "ﬁne ligature", "the the the the", "\r\nwindows\r\n",
]


def walked(text, a_model, b_model):
    """Groups of (a ids, b ids): both token lists are walked side by side."""
    if not text:
        return []
    to_byte = {}
    for byte in range(256):
        plain = 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174
        to_byte[chr(byte if plain else 256 + sum(v >= 256 for v in map(ord, to_byte)))] = byte
    first = a_model.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(to_byte[c] for c in token)) for i, token in zip(first.ids, first.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = iter(a), iter(b)
    for number, token in a:
        left.append(number)
        at_a += len(token)
        while at_b < at_a:
            number, token = next(b)
            right.append(number)
            at_b += len(token)
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def models():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=FILES[1])


def test_groups_and_counts_match_a_walk(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, TEXTS[0])], "doc_id long, text string").withColumn("n_a", F.lit("clash"))
    groups = {key: walked(text, *models()) for key, text in enumerate(TEXTS)}
    assert sum(map(bool, groups.values())) > 8
    for row in ta.token_groups(docs, *FILES).collect():
        cut = lambda tokens, ends: [tokens[start:end] for start, end in zip([0, *ends], ends)]
        assert list(zip(cut(row.a_tokens, row.a_ends), cut(row.b_tokens, row.b_ends))) == groups[row.doc_id]
    every = [groups[key] for key in [*range(len(TEXTS)), 0]]
    counts = Counter((a[-1], b[-1]) for found in every for a, b in found)
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))
    text = lambda ids: ",".join(map(str, ids))
    expected = Counter(
        (key, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
         sum(counts[a[-1], b[-1]] == highest[b[-1]] for a, b in found), sum(counts[a[-1], b[-1]] for a, b in found),
         hashlib.sha256(";".join(f"{text(a)}|{text(b)}" for a, b in found).encode()).hexdigest() if found else "")
        for key, found in zip([*range(len(TEXTS)), 0], every)
    )
    assert Counter(map(tuple, ta.linked_tokens(docs, *FILES).collect())) == expected


def test_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, ta.linked_tokens(docs, *FILES).collect())) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert ta.linked_tokens(docs.limit(0), *FILES).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 120)), st.sets(st.integers(1, 120)))
def test_shared_cuts_are_all_common_ends(a, b):
    a, b = sorted(a | {121}), sorted(b | {121})
    cuts = ta.shared_cuts(np.array(a), np.array(b))
    common = sorted(set(a) & set(b))
    assert [list(cut) for cut in cuts] == [[a.index(end) + 1 for end in common], [b.index(end) + 1 for end in common]]
