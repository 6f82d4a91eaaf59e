"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte there is a shared cut, and the tokens between two shared cuts form a
group.  The cuts are found by dividing: a shared cut near the middle of an
interval, then both halves; an interval without one is a group.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.shelves import SHELF_BYTES, by_frequency, low_and_high, one_list, places_of, starts
from cinelake.llm.token_counts import PATTERN
from cinelake.operators.lineage import stage
from cinelake.sources.tables import read_table

# Neighbours of the middle that are tried before a whole interval is searched.
_NEAR = 8
_GROUPS = "a_tokens array<int>, b_tokens array<int>, a_ends array<int>, b_ends array<int>"


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers in the folder that TOKENIZER_DIR names agree on every document.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best``, ``count_sum`` and ``groups_sha256``, see :func:`linked_tokens`.
    """
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    return linked_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def token_groups(docs: DataFrame, ranks: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The tokens of every text under two tokenizers, in groups that cover the same bytes.

    ``ranks`` is a file of byte-pair ranks (tokenizer a), ``pieces`` a model of
    word pieces (tokenizer b).  Spark hands both to the executors.  A space is
    put before each text, as b does by itself.  Names of special tokens in a
    text are plain text.

    Columns: the id, ``a_tokens``, ``b_tokens`` and, per group, where it ends
    in them (``a_ends``, ``b_ends``).  All four are empty for texts that are
    null or empty, or whose tokens do not give back the text: b reads some
    characters as others.  Every row gives a row; other columns are ignored.
    """
    rows, kind, group = _prepared(docs, ranks, pieces, id_column, text_column)
    return rows.mapInArrow(group, f"id {kind}, {_GROUPS}").withColumnRenamed("id", id_column)


def _prepared(docs: DataFrame, ranks: str, pieces: str, id_column: str, text_column: str) -> tuple[DataFrame, str, Callable]:
    """The rows' ids and texts, the ids' type, and the function that gives their groups batch by batch."""
    context = docs.sparkSession.sparkContext
    context.addFile(ranks)
    context.addFile(pieces)
    names = [path.rstrip("/").rpartition("/")[2] for path in (ranks, pieces)]

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*map(SparkFiles.get, names))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                pairs = [encoded(text, a, b) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], *_grouped(pairs, a.lengths, b.lengths)], ["id", "a_tokens", "b_tokens", "a_ends", "b_ends"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows, docs.schema[id_column].dataType.simpleString(), grouped


class _BytePairs:
    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding.encode_ordinary
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)


class _WordPieces:
    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = lambda text: model.encode(text, num_threads=1)
        self.bytes = [_piece_bytes(model, number) for number in range(model.get_piece_size())]
        self.lengths = np.array([len(piece) for piece in self.bytes])


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()


@lru_cache(maxsize=1)
def _tokenizers(ranks: str, pieces: str) -> tuple[_BytePairs, _WordPieces]:
    """Both tokenizers, loaded once per Python worker."""
    return _BytePairs(ranks), _WordPieces(pieces)


def encoded(text: str | None, a: _BytePairs, b: _WordPieces) -> tuple[list[int], list[int]]:
    """The text's tokens under both, or none if the pieces do not give it back."""
    if not text:
        return [], []
    second = b.encode(text)
    if b"".join([b.bytes[token] for token in second]) != b" " + text.encode():
        return [], []
    return a.encode(" " + text), second


def _grouped(pairs: list[tuple[list[int], list[int]]], a_lengths: np.ndarray, b_lengths: np.ndarray) -> list[pa.Array]:
    """Groups of several texts at once: their tokens follow each other, and each text ends in a shared cut."""
    sizes = [np.array([len(tokens[side]) for tokens in pairs]) for side in (0, 1)]
    tokens = [np.fromiter((t for pair in pairs for t in pair[side]), np.int32, sizes[side].sum()) for side in (0, 1)]
    cuts = shared_cuts(np.cumsum(a_lengths[tokens[0]]), np.cumsum(b_lengths[tokens[1]]))
    texts = np.searchsorted(cuts[0], np.cumsum(sizes[0]), side="right")
    counts = np.diff(texts, prepend=0)
    listed = lambda values, ends: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))
    within = [cut - np.repeat(starts(size), counts) for cut, size in zip(cuts, sizes)]
    return [*(listed(t, np.cumsum(s)) for t, s in zip(tokens, sizes)), *(listed(w, texts) for w in within)]


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end at or before every byte where both end.

    ``a`` and ``b`` are the ends of all tokens, ascending; their last is shared.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Open intervals of a's tokens: shared cuts lie before the first and after the last token of each.
    first, last = np.array([0]), np.array([len(a) - 1])
    found = [last]
    while len(first):
        cut = _near_middle(a, b, first, last)
        split = cut >= 0
        first, last, cut = first[split], last[split], cut[split]
        found.append(cut)
        first, last = np.concatenate([first, cut + 1]), np.concatenate([cut, last])
        longer = first < last
        first, last = first[longer], last[longer]
    cuts = np.sort(np.concatenate(found))
    return cuts + 1, np.searchsorted(b, a[cuts]) + 1


def _near_middle(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each interval a token before its last one that ends in a shared cut, near the middle; -1 without any."""
    cut, waiting = np.full(len(first), -1), np.arange(len(first))
    middle = (first + last - 1) // 2
    for step in range(_NEAR):
        token = middle[waiting] + (step // 2 + 1 if step % 2 else -(step // 2))
        inside = (token >= first[waiting]) & (token < last[waiting])
        # Once a step leaves the interval to the left, all tokens have been tried.
        waiting, token = waiting[inside | (step % 2 == 1)], token[inside | (step % 2 == 1)]
        ends = a[token]
        hit = (b[np.searchsorted(b, ends)] == ends) & (token < last[waiting])
        cut[waiting[hit]] = token[hit]
        waiting = waiting[~hit]
    for interval in waiting[last[waiting] - first[waiting] > _NEAR].tolist():
        ends = a[first[interval] : last[interval]]
        shared = np.flatnonzero(b[np.searchsorted(b, ends)] == ends)
        if len(shared):
            cut[interval] = first[interval] + shared[np.abs(shared - len(ends) // 2).argmin()]
    return cut


def linked_tokens(docs: DataFrame, ranks: str, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sums up the groups of every text, as from :func:`token_groups`, and how usual its links are in the whole table.

    A link joins the two tokens that end at a shared cut.  Its count is how
    many links of the table join the same two tokens.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that no other link of the same b token exceeds in count),
    ``count_sum`` (over all links) and ``groups_sha256``, of the groups written
    as ``a1,a2|b1;a3|b2,b3``; it is empty for a row without tokens.
    """
    rows, kind, group = _prepared(docs, ranks, pieces, id_column, text_column)
    shelves = stage(rows.mapInArrow(
        lambda batches: _shelved(group(batches)), f"shelf long, ids array<{kind}>, n_a array<int>, n_b array<int>, n_links array<int>, "
        "digests array<string>, low binary, high binary, a array<int>, b array<int>, uses array<int>"
    ))
    links = shelves.select("shelf", F.posexplode(F.arrays_zip("a", "b", "uses")).alias("place", "of")).select("shelf", "place", "of.*")
    counts = links.groupBy("a", "b").agg(F.sum("uses").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    facts = links.join(known, ["a", "b"]).select(F.col("shelf").alias("of_shelf"), "place", "count", "best")
    found = shelves.drop("a", "b", "uses").groupBy("shelf").cogroup(facts.groupBy("of_shelf")).applyInArrow(
        _summed, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
    return found.withColumnRenamed("id", id_column)


def _shelved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shelves of documents: their distinct links, and the places of each document's links among them."""
    number, held = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= 2 * SHELF_BYTES:
            yield _shelf(number, held)
            number, held = number + 1, []
    if held:
        yield _shelf(number, held)


def _shelf(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, *lists = (pa.concat_arrays(columns) for columns in zip(*(part.columns for part in held)))
    (a, n_a), (b, n_b), (a_ends, count), (b_ends, _) = map(_flat, lists)
    last_a, last_b = a_ends + np.repeat(starts(n_a), count), b_ends + np.repeat(starts(n_b), count)
    pairs, found = np.unique(a[last_a - 1].astype(np.int64) << 32 | b[last_b - 1], return_inverse=True)
    order, rank = by_frequency(found, len(pairs))
    listed = lambda values: one_list(pa.array(values, pa.int32()))
    return pa.RecordBatch.from_pydict({
        "shelf": [number], "ids": one_list(ids), "n_a": listed(n_a), "n_b": listed(n_b), "n_links": listed(count),
        "digests": one_list(pa.array(_digests(a, b, last_a, last_b, count), pa.string())), **low_and_high(rank[found]),
        "a": listed(pairs[order] >> 32), "b": listed(pairs[order] & 0xFFFFFFFF), "uses": listed(np.bincount(found, minlength=len(pairs))[order]),
    })


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the length of each."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def _digests(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, count: np.ndarray) -> list[str]:
    """Hashes of each text's groups; every token is written with the mark that follows it."""
    size_a, size_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
    written = np.empty(len(a) + len(b), object)
    marks = [np.full(len(a), ","), np.full(len(b), ",")]
    marks[0][last_a - 1], marks[1][last_b - 1] = "|", ";"
    written[np.arange(len(a)) + np.repeat(last_b - size_b, size_a)] = _texts(a, marks[0] == "|", "|")
    written[np.arange(len(b)) + np.repeat(last_a, size_b)] = _texts(b, marks[1] == ";", ";")
    bounds = np.append(0, last_a + last_b)[np.append(0, np.cumsum(count))].tolist()
    hashed = lambda parts: hashlib.sha256("".join(parts)[:-1].encode()).hexdigest() if len(parts) else ""
    return [hashed(written[start:end].tolist()) for start, end in zip(bounds, bounds[1:])]


def _texts(tokens: np.ndarray, closing: np.ndarray, mark: str) -> np.ndarray:
    """Tokens in decimal, followed by a comma or, where ``closing``, by ``mark``."""
    return _decimals(mark)[2 * tokens + closing]


@lru_cache(maxsize=2)
def _decimals(mark: str, size: int = 1 << 17) -> np.ndarray:
    return np.array([f"{number}{end}" for number in range(size) for end in (",", mark)], object)


def _summed(shelf: pa.Table, facts: pa.Table) -> pa.Table:
    """One row per document of a shelf, given the table's counts of the shelf's links."""
    get = lambda name: shelf[name][0].values
    links = get("n_links").to_numpy().astype(np.int64)
    known = np.zeros((2, len(facts)), np.int64)
    known[:, facts["place"].to_numpy()] = facts["count"].to_numpy(), facts["best"].to_numpy()
    sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(known[:, places_of(shelf, 0)], axis=1)], axis=1)
    counted, best = np.diff(sums[:, np.append(0, np.cumsum(links))], axis=1)
    return pa.table({
        "id": get("ids"), "n_a": get("n_a").cast(pa.int64()), "n_b": get("n_b").cast(pa.int64()), "n_groups": links, "n_links": links,
        "n_best": best, "count_sum": counted, "groups_sha256": get("digests"),
    })
