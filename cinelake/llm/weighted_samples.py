"""Document fingerprints from consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For every position
of the fingerprint, each word draws a value from gamma variables that depend
only on the word and the position, and the smallest value wins.  Two texts
agree in a position with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.lineage import materialize
from cinelake.operators.ranking import number_rows
from cinelake.sources.tables import read_table

#: Positions of a fingerprint; the similarity's standard error is at most 1 / 16.
POSITIONS = 64
SPACE = r"[\x20\x09-\x0D]+"
#: Texts per partition while words are counted.
PARTITION_TEXTS = 2_000
_PART = 8
_IDENTITY = ["key", "n_chars"]


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edit replaces the last third of the text by the start of the next
    document's, in descending order of ``doc_id`` (the first follows the last).
    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness from 0 to 1 of the document's
    fingerprint to that of its edited text (``near_edited``) and of the next
    document (``near_next``).
    """
    return compare_edits(read_table(spark, source_dir, "documents"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """See :func:`edit_likeness`; ``docs`` needs ``doc_id`` and ``text``.

    A null text counts as empty, and all empty texts are alike.  Null ids come
    last.  Repeated rows (equal id and text) stand in the order once and each
    get the same result.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("key"), F.length(text).alias("n_chars"), "doc_id", text.alias("text"))
    rows = texts.groupBy(*_IDENTITY).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    rows = number_rows(rows, [F.col("doc_id").desc_nulls_last(), F.col("key"), F.col("n_chars")], "place")
    total = rows.count()
    before = F.pmod(F.col("place") - 2, F.lit(max(total, 1))) + 1
    following = rows.select(before.alias("place"), F.col("key").alias("next_key"), F.col("n_chars").alias("next_chars"))
    order = rows.join(following, "place")

    # Both readers of this shuffle find the texts in place, and so do the counts after them.
    placed = texts.drop("doc_id").repartition(max(1, -(-total // PARTITION_TEXTS)), *_IDENTITY).dropDuplicates(_IDENTITY)
    wanted = order.select(
        F.col("key").alias("for_key"), F.col("n_chars").alias("for_chars"), F.col("next_key").alias("key"), F.col("next_chars").alias("n_chars")
    )
    third = F.expr("for_chars div 3").cast("int")
    heads = placed.join(wanted, _IDENTITY).select(
        F.col("for_key").alias("key"), F.col("for_chars").alias("n_chars"), F.substring("text", F.lit(1), third).alias("head")
    )
    kept = (F.col("n_chars") - F.expr("n_chars div 3")).cast("int")
    edited = placed.join(heads, _IDENTITY).select(
        *_IDENTITY, "text", F.concat(F.substring("text", F.lit(1), kept), "head").alias("edited")
    )
    digests = edited.select(*_IDENTITY, F.sha2("edited", 256).alias("edited_sha256"))
    # In one job, so that both sides read the same shuffled texts.
    prints = materialize(fingerprints(edited, _IDENTITY, ["text", "edited"]).join(digests, _IDENTITY))
    own, changed = F.col("text").alias("own"), F.col("edited").alias("changed")
    following = prints.select(F.col("key").alias("next_key"), F.col("n_chars").alias("next_chars"), F.col("text").alias("next"))
    joined = order.join(prints.select(*_IDENTITY, "edited_sha256", own, changed), _IDENTITY).join(following, ["next_key", "next_chars"])
    return joined.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "edited_sha256",
        written("own").alias("fingerprint"), written("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"),
    ).drop("_copy")


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The fingerprints of several text columns, each an array of 64 numbers below 32768.

    Rows with equal ``keys`` count as one text.  An empty text has one nameless
    word.  Texts of one row share most of their words, whose random variables
    are then drawn once for all of them.
    """
    words = lambda c: F.array_remove(F.split(c, SPACE), "")
    sides = F.array(*(F.struct(F.lit(i).alias("side"), words(c).alias("words")) for i, c in enumerate(columns)))
    terms = texts.select(*keys, F.explode(sides).alias("of"))
    terms = terms.select(*keys, "of.side", F.explode_outer("of.words").alias("word")).select(*keys, "side", F.xxhash64("word").alias("term"))
    counts = [F.count(F.when(F.col("side") == i, 1)).alias(f"count_{i}") for i in range(len(columns))]
    # Eight positions a row: more would outgrow what the JVM compiles as one method.
    parts = F.explode(F.sequence(F.lit(0), F.lit(POSITIONS // _PART - 1))).alias("part")
    weights = [F.when(F.col(f"count_{i}") > 0, F.ln(f"count_{i}")).alias(f"weight_{i}") for i in range(len(columns))]
    weighted = terms.groupBy(*keys, "term").agg(*counts).select(*keys, "term", *weights, parts)
    drawn = weighted.select(*keys, "part", *(f"weight_{i}" for i in range(len(columns))), *_draws())
    least = drawn.groupBy(*keys, "part").agg(
        *(F.min(_value(i, side)).alias(f"_{side}_{i}") for side in range(len(columns)) for i in range(_PART))
    )
    short = [
        F.array(*(F.xxhash64(f"_{side}_{i}").bitwiseAND(F.lit(0x7FFF)).cast("short") for i in range(_PART))).alias(c)
        for side, c in enumerate(columns)
    ]
    rows = least.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("part", *short))).alias("parts"))
    return rows.select(*keys, *(F.flatten(f"parts.{c}").alias(c) for c in columns))


def _draws() -> list[Column]:
    """The random variables of a word (``term``) in the positions of one ``part``.

    ``rate`` and ``chance`` follow a gamma distribution of shape 2 (``chance``
    as its logarithm) and ``shift`` is uniform.  The positions of a part share
    one ``chance``: each keeps its collision rate, at fewer logarithms.
    """
    # Uniform numbers from separate bits of a hash, never 0 or 1.
    uniform = lambda bits, low, size: f"((shiftrightunsigned({bits}, {low}) & {(1 << size) - 1}L) + 0.5D) / {1 << size}D"
    shared = "xxhash64(term, part)"
    draws = [F.expr(f"ln(-ln({uniform(shared, 0, 32)} * {uniform(shared, 32, 32)}))").alias("chance")]
    for i in range(_PART):
        bits = f"xxhash64(term, part, {i})"
        draws.append(F.expr(f"-ln({uniform(bits, 0, 21)} * {uniform(bits, 21, 21)})").alias(f"rate_{i}"))
        draws.append(F.expr(uniform(bits, 42, 22)).alias(f"shift_{i}"))
    return draws


def _value(i: int, side: int) -> Column:
    """Logarithm of a word's value in a position, null if the text lacks it: the smallest one wins.

    The weight w is rounded down to y = exp(rate (t - shift)) with
    t = floor(ln w / rate + shift); the value is chance / (y exp(rate)).  Its
    winner names both the word and y.
    """
    return F.expr(f"chance - rate_{i} * (floor(weight_{side} / rate_{i} + shift_{i}) - shift_{i} + 1)")


def written(samples: Column | str) -> Column:
    """A fingerprint as text: four hexadecimal digits per position."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of positions in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(left, right, lambda x, y: x == y), lambda same: same)) / F.lit(float(POSITIONS))
