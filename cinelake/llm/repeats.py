"""Removing passages that occur more than once anywhere in a corpus, to the byte.

The work is done by suffix order: where suffixes are sorted, those that share
their next 200 bytes are neighbours.  Among neighbours, every place but the
first in the corpus has an earlier match, so its longest previous factor is at
least that long, and every place but the last has a later one.

Sorting all suffixes of a corpus would move many times its size.  So each run of
places is first looked up by an anchor: of the 100-byte grams inside a place's
200 bytes, the one with the smallest hash.  Equal strings have equal anchors,
and neighbouring places mostly share one.  An anchor that occurs once rules out
all its places; one that always stands in the same surroundings settles them
too.  What remains is dealt out by anchor, and every task sorts the suffixes of
its share.  Places of an anchor that is too common for one task are compared by
hashes of their strings instead, which Spark can add up before it shuffles them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.lineage import checkpoint_dir
from cinelake.sources.tables import read_table

#: Bytes that must match.
LENGTH = 200
#: Bytes of an anchor.  Shorter ones are fewer, but more of them occur twice by chance.
GRAM = 100
#: Occurrences of an anchor whose suffixes one task sorts; anchors with more are compared by hashes.
MAX_SORTED = 5_000
#: Places that are searched for anchors at a time; bounds the memory for a long text.
_CHUNK = 1 << 20

# Polynomial hashes modulo 2^64 with an odd base, whose inverse lets one
# running sum serve all substrings.  Bytes stand for random numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256`` of the remaining bytes.
    """
    return remove_repeats(read_table(spark, source_dir, "documents")).drop("kept")


def remove_repeats(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes) and their figures for every row of ``docs``.

    Every copy of a repeated passage goes, also within one text.  With
    ``keep_first``, the copy with the smallest ``doc_id``, and there the
    leftmost, stays.  Texts count as UTF-8 bytes, a null text as empty; matches
    never span two texts.  Repeated rows are copies of each other, but with
    ``keep_first`` they count as one text and keep the same.  Other columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("hash"), text.cast("binary").alias("data"))
    marks = repeated_places(texts, keep_first).groupBy("doc_id", "hash").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(data: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_without(*row) for row in zip(data, begins, ends)],
            columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    cuts = _with_texts(texts, marks, "left")
    return cuts.select("doc_id", cut("data", "begins", "ends").alias("of")).select("doc_id", "of.*")


def _with_texts(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Joins ``rows`` to their texts by number and hash; every use reads the same shuffled texts."""
    named = rows.withColumnsRenamed({"doc_id": "_doc_id", "hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("hash") == F.col("_hash"))
    return texts.join(named, same, how).drop("_doc_id", "_hash")


def _without(data: bytes, begins: np.ndarray | None, ends: np.ndarray | None) -> tuple:
    """The bytes outside all strings that start from a begin up to, not including, its end."""
    kept, spans = data, 0
    if begins is not None and len(begins):
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, np.asarray(begins), 1)
        np.add.at(steps, np.asarray(ends) + (LENGTH - 1), -1)
        covered = steps.cumsum()[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
        spans = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
    return kept, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()


def repeated_places(texts: DataFrame, keep_first: bool = False) -> DataFrame:
    """Runs of places that repeat, as (``doc_id``, ``hash``, ``begin``, ``end``).

    ``texts`` has ``doc_id``, the text's ``hash`` and its bytes as ``data``.
    With ``keep_first`` only places with an earlier match count.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_anchored, f"doc_id {kind}, hash long, first int, last int, gram long, context long")
    grams = found.groupBy("gram").agg(
        F.count("*").alias("copies"), (F.min("context") != F.max("context")).alias("mixed")
    ).filter("copies > 1")
    sorted_gram = F.when(F.col("mixed") & (F.col("copies") <= MAX_SORTED), F.col("gram")).alias("gram")
    shared = _stored(found.join(grams, "gram").select("doc_id", "hash", "first", "last", "context", "mixed", sorted_gram))

    # One run of places stands for all that have the same surroundings.
    kinds = (shared if keep_first else shared.filter("mixed")).groupBy("context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "hash", "first", "last")).alias("at"),
        F.first("gram").alias("gram"), F.first("mixed").alias("mixed"),
    )
    runs = _with_texts(texts, kinds.filter("mixed").select("at.*", "context", "copies", "gram"), "inner").withColumn(
        "data", F.substring("data", F.col("first") + 1, F.col("last") - F.col("first") + LENGTH)
    )
    matches = _matched_by_order(runs.filter("gram IS NOT NULL"), keep_first).unionByName(
        _matched_by_hash(runs.filter("gram IS NULL"), keep_first)
    )
    if keep_first:
        here = F.struct("doc_id", "hash", "first", "last")
        whole = shared.join(kinds.select("context", "at"), "context").filter(~F.col("at").eqNullSafe(here))
        parts = kinds.select("context", "at.*")
    else:
        whole, parts = shared.filter("NOT mixed"), shared.filter("mixed")
    return whole.select("doc_id", "hash", F.col("first").alias("begin"), (F.col("last") + 1).alias("end")).union(
        parts.join(matches, "context").select("doc_id", "hash", F.col("first") + F.col("low"), F.col("first") + F.col("high") + 1)
    )


def _matched_by_order(runs: DataFrame, keep_first: bool) -> DataFrame:
    """Offsets ``low`` to ``high`` in each ``context`` where a match starts, from the suffix order of each anchor's runs."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*waiting, batch])
            grams = rows["gram"].to_numpy()
            # The last anchor may go on in the next batch.
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if cut:
                yield _matches(rows.slice(0, cut), keep_first)
            waiting = rows.slice(cut).to_batches()
        if waiting:
            yield _matches(pa.Table.from_batches(waiting), keep_first)

    dealt = runs.select("gram", "doc_id", "hash", "first", "context", "copies", "data").repartition("gram")
    ordered = dealt.sortWithinPartitions("gram", "doc_id", "hash", "first").select("gram", "context", "copies", "data")
    return ordered.mapInArrow(matched, "context long, low int, high int")


def _matches(rows: pa.Table, keep_first: bool) -> pa.RecordBatch:
    """The matches among some runs, which are in the order of the corpus."""
    contexts, copies, texts = rows["context"].to_numpy(), rows["copies"].to_numpy(), rows["data"].to_pylist()
    # A repeated row brings its run again.
    fresh = np.append(True, contexts[1:] != contexts[:-1])
    contexts, copies, texts = contexts[fresh], copies[fresh], [text for text, new in zip(texts, fresh) if new]
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    # Places whose whole string lies in their run.
    places = np.flatnonzero(np.arange(sizes.sum()) < np.repeat(starts + sizes - LENGTH + 1, sizes))
    order, equal = suffix_order(np.frombuffer(b"".join(texts), np.uint8), places)
    repeated = np.zeros(sizes.sum() + 1, bool)
    repeated[order[1:][equal]] = True
    if not keep_first:
        repeated[order[:-1][equal]] = True
        repeated[places] |= np.repeat(copies > 1, sizes - LENGTH + 1)
    low = np.flatnonzero(repeated & ~np.append(False, repeated[:-1]))
    high = np.flatnonzero(repeated[:-1] & ~repeated[1:])
    run = np.searchsorted(starts, low, "right") - 1
    columns = [contexts[run], (low - starts[run]).astype(np.int32), (high - starts[run]).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "low", "high"])


def suffix_order(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` sorted by their next 200 bytes, and whether each but the first equals the one before.

    Equal ones stay in the order of the text, so the first of them is the only
    one without an earlier match.
    """
    size = len(data)
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + size]
    width = 8
    while width < LENGTH:
        # Two known ranks, which may overlap, order twice as many bytes.
        order = np.argsort(keys)
        ranks = np.empty(size, np.uint64)
        ranks[order] = np.append(0, np.cumsum(np.diff(keys[order]) != 0))
        step = min(width, LENGTH - width)
        keys = ranks << np.uint64(32) | np.append(ranks[step:], np.zeros(min(step, size), np.uint64))
        width += step
    order = places[np.argsort(keys[places], kind="stable")]
    return order, np.diff(keys[order]) == 0


def _matched_by_hash(runs: DataFrame, keep_first: bool) -> DataFrame:
    """As :func:`_matched_by_order`, from hashes of all strings."""
    places = runs.withColumn("place", F.explode(F.sequence("first", "last"))).select(
        "context", "copies", (F.col("place") - F.col("first")).alias("offset"), F.struct("doc_id", "hash", "place").alias("at"),
        F.xxhash64(F.substring("data", F.col("place") - F.col("first") + 1, F.lit(LENGTH))).alias("string"),
    )
    strings = places.groupBy("string").agg(F.sum("copies").alias("total"), F.min("at").alias("earliest"))
    repeated = places.join(strings.filter("total > 1"), "string")
    if keep_first:
        repeated = repeated.filter(~F.col("at").eqNullSafe(F.col("earliest")))
    rank = F.dense_rank().over(Window.partitionBy("context").orderBy("offset"))
    return repeated.withColumn("run", F.col("offset") - rank).groupBy("context", "run").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    ).drop("run")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written once as Parquet under the checkpoint folder; a fraction of a checkpoint's size."""
    path = f"{checkpoint_dir(rows.sparkSession)}/repeats-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every text."""
    powers = [_powers(base, _CHUNK + LENGTH) for base in (_BASE, _INVERSE)]
    for batch in batches:
        found = []
        for row, data in enumerate(batch["data"]):
            octets = np.frombuffer(data.as_buffer(), np.uint8)
            for start in range(0, len(octets) - LENGTH + 1, _CHUNK):
                first, last, gram, context = anchors(octets[start : start + _CHUNK + LENGTH - 1], *powers)
                found.append((np.full(len(first), row), first + start, last + start, gram, context))
        if found:
            rows, first, last, gram, context = map(np.concatenate, zip(*found))
            columns = [first.astype(np.int32), last.astype(np.int32), gram.view(np.int64), context.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows)), batch["hash"].take(pa.array(rows)), *map(pa.array, columns)],
                ["doc_id", "hash", "first", "last", "gram", "context"],
            )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


def _scattered(values: np.ndarray) -> np.ndarray:
    """Spreads the low bits of polynomial hashes over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def anchors(data: np.ndarray, powers: np.ndarray, inverses: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of places with one anchor: first and last place, the anchor's hash and that of its surroundings.

    The surroundings are all bytes that the run's strings cover, and where in
    them the anchor stands.
    """
    count = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * inverses[:count])])
    grams = _scattered((sums[GRAM:] - sums[:-GRAM]) * powers[: count - GRAM + 1])
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << 21) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    last = np.append(first[1:], len(at)) - 1
    place = at[first]
    around = _scattered((sums[last + LENGTH] - sums[first]) * powers[first])
    shape = ((place - first) * LENGTH + last - first).astype(np.uint64)
    return first, last, grams[place], _scattered(around + shape * np.uint64(_BASE))
