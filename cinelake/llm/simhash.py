"""Near-duplicate groups of documents from SimHash fingerprints and vantage-point trees.

Every text becomes a 64-bit fingerprint.  Distinct fingerprints are dealt into
shards by a vantage-point tree: a node splits the space into the fingerprints
within some distance of its vantage point and those beyond it.  By the triangle
inequality, only fingerprints within the search radius of that border can have
a partner on the other side, so only those are copied across it.  Every pair
within the radius then meets in at least one shard, and each shard is searched
exactly, by a local tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.operators.lineage import materialize
from cinelake.sources.tables import read_table

#: Distinct fingerprints that one shard should hold.
SHARD_ROWS = 8_192
#: The tree is built from a sample of at most about this many fingerprints per shard.
SAMPLE_PER_SHARD = 24
#: Most shards of one tree; beyond them shards grow, and their local trees take over.
MAX_SHARDS = 8_192
#: Below this many fingerprints a local tree compares all pairs.
BLOCK_ROWS = 1_024


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, on 3-word shingles within 2 bits.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links can reach.
    """
    docs = read_table(spark, source_dir, "documents")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    links chain.  ``component_id`` is the smallest id of a chain.  A null or
    empty text has fingerprint 0 and is linked like any other.  Repeated rows
    stay repeated.  A null id stays null and never names a group that has
    another id.  Other columns are ignored; ids may be of any orderable type.
    """
    named = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    marked = materialize(named.select("_id", fingerprint("_text", shingle_words).alias("fingerprint")))
    firsts = marked.groupBy("fingerprint").agg(F.min("_id").alias("first_id"))
    roots = connected_components(near_pairs(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named_prints = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named_prints, "fingerprint").select(
        F.col("_id").alias(id_column), "fingerprint", "component_id"
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a signed long; null counts as empty.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a bit is set if more than half of the shingles' XXH64 values have it.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = (_simhash(t, shingle_words) for t in texts)
        return pd.Series(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return simhash(text)


def _simhash(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(octets).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column of distinct fingerprints.  A shard returns a
    spanning forest of its pairs, not every pair: the same chains at no more
    than one row per member.
    """
    total = prints.count()
    shards = min(MAX_SHARDS, -(-total // SHARD_ROWS))
    every = max(1, total // (SAMPLE_PER_SHARD * max(shards, 1)))
    tree = None
    if shards > 1:
        picked = prints.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0)
        sample = np.sort(np.array([r[0] for r in picked.collect()], np.int64)).view(np.uint64)
        tree = _grow(sample, shards, max_bits, np.random.default_rng(7))

    @F.pandas_udf("array<int>")
    def shards_of(values: pd.Series) -> pd.Series:
        return pd.Series(_route(tree, values.to_numpy(np.int64).view(np.uint64), max_bits))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        parent = np.arange(len(values))
        for left, right in _pairs(values, np.arange(len(values)), max_bits):
            parent = _unite(parent, left, right)
        linked = np.flatnonzero(parent != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[parent[linked]]})

    dealt = prints.select("fingerprint", F.explode(shards_of("fingerprint")).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def _distance(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def _border(values: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int, float]:
    """The vantage point and distance that split ``values`` with the fewest copies across the border."""
    best = (values[0], 64, 2.0)
    for point in rng.choice(values, min(12, len(values)), replace=False):
        counts = np.bincount(_distance(values, point), minlength=65)
        inside = counts.cumsum()
        near = inside - np.concatenate([np.zeros(radius, int), inside[:-radius]]) if radius else 0 * inside
        cost = np.maximum(inside, len(values) - inside + near) / len(values) + near / len(values)
        edge = int(cost[:64].argmin())
        if cost[edge] < best[2]:
            best = (point, edge, float(cost[edge]))
    return best


def _grow(sample: np.ndarray, shards: int, radius: int, rng: np.random.Generator):
    """A tree with about ``shards`` leaves: (point, edge, inner, outer), or None for a leaf."""
    if shards <= 1 or len(sample) < 4:
        return None
    point, edge, cost = _border(sample, radius, rng)
    if cost >= 1.5:
        return None
    near = _distance(sample, point)
    inner, outer = sample[near <= edge], sample[near > edge - radius]
    share = len(inner) / max(1, len(inner) + len(outer))
    left = min(shards - 1, max(1, round(shards * share)))
    return point, edge, _grow(inner, left, radius, rng), _grow(outer, shards - left, radius, rng)


def _route(tree, values: np.ndarray, radius: int) -> list[list[int]]:
    """The numbers of the leaves in which each value belongs."""
    found: list[list[int]] = [[] for _ in values]
    leaves = 0
    stack = [(tree, np.arange(len(values)))]
    while stack:
        node, rows = stack.pop()
        if node is None:
            for row in rows:
                found[row].append(leaves)
            leaves += 1
            continue
        point, edge, inner, outer = node
        near = _distance(values[rows], point)
        stack += [(outer, rows[near > edge - radius]), (inner, rows[near <= edge])]
    return found


def _pairs(values: np.ndarray, rows: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within ``radius``, in blocks; a pair may come twice."""
    rng = np.random.default_rng(7)
    stack = [rows]
    while stack:
        rows = stack.pop()
        if len(rows) > BLOCK_ROWS:
            probe = values[rng.choice(rows, 512)]
            point, edge, cost = _border(probe, radius, rng)
            near = _distance(values[rows], point)
            inner, outer = rows[near <= edge], rows[near > edge - radius]
            if cost < 1.5 and max(len(inner), len(outer)) < 0.95 * len(rows):
                stack += [inner, outer]
                continue
        for start in range(0, len(rows), 256):
            block = rows[start : start + 256]
            left, right = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[rows[start:]]) <= radius)
            apart = left != right
            yield block[left[apart]], rows[start:][right[apart]]


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``parent``, where every row names the smallest row of its set, after uniting pairs."""
    while len(left):
        a, b = parent[left], parent[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
