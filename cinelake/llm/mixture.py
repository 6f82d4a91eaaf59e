"""Mixing sources to target weights, in fixed-length blocks of words.

The words of each source are packed end to end into blocks.  A source's target
says how many blocks (slots) the mix takes from it, and every slot draws its
output shard at random, so the source counts of a shard are a multinomial draw
given the sources' totals: no source misses its target by chance.  A slot finds
its block through a pseudorandom permutation of the source's block numbers, one
per pass over the source, and blocks and slots are then joined by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.lineage import materialize
from cinelake.sources.tables import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Documents per group when their places in a source are summed up.
GROUP_ROWS = 20_000
#: Slots that one row unfolds into.
RUN_SLOTS = 1_000
_ROUNDS = 24


def document_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes from every document, by the weights 5, 2, 1 of the sources in turn.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    that the mix wants from the source) and ``taken`` (words it takes from the
    document, repeats counted).
    """
    placed = place_documents(read_table(spark, source_dir, "documents"))
    taken = mixed_pieces(placed).groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_blocks(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
    block_words: int = 512, shard_blocks: int = 1_024,
) -> DataFrame:
    """The mix itself: one row per block of an output shard.

    Columns: ``shard``, ``slot`` (its order in the shard), ``source``, ``words``,
    ``doc_ids`` (the documents in the block, in order) and ``text``, whose words
    are joined by single spaces.  ``docs`` has ``doc_id``, ``text`` and
    ``source``; see :func:`place_documents` for odd rows.
    """
    placed = place_documents(docs, weights, max_repeats)
    pieces = mixed_pieces(placed, block_words, shard_blocks).drop("row")
    texts = docs.select(_text_key("doc_id", "text").alias("key"), "text").dropDuplicates(["key"])
    words = F.split(F.regexp_replace("text", f"^{SPACE}", ""), SPACE)
    cut = F.array_join(F.slice(words, (F.col("skip") + 1).cast("int"), F.col("words").cast("int")), " ")
    parts = pieces.join(texts, "key").select(
        "shard", "slot", "source", "words", F.struct("at", "id", cut.alias("text")).alias("part")
    )
    # A block holds at most block_words pieces.
    blocks = parts.groupBy("shard", "slot", "source").agg(
        F.sum("words").alias("words"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    return blocks.select(
        "shard", "slot", "source", "words", F.col("parts.id").alias("doc_ids"),
        F.array_join("parts.text", " ").alias("text"),
    )


def place_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Every document's size, its place in its source and the source's target.

    Columns: ``row`` (a number of the row), ``id``, ``key``, ``source``,
    ``source_no``, ``size``, ``start`` (words before it in its source),
    ``source_size`` and ``target``.  A null text has size 0; a null source is a
    source of its own, the last one.  Repeated rows count as often as they
    come.  Other columns are ignored.  An empty table gives an empty result.
    """
    text = F.col(text_column)
    sized = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        _text_key(id_column, text_column).alias("key"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    ))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    named = targets.withColumnRenamed("source", "_source")
    known = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    groups = max(1, -(-sized.count() // GROUP_ROWS))
    known = known.withColumn("_group", F.pmod("key", F.lit(groups)))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = known.groupBy("source_no", "_group").agg(F.sum("size").alias("_sum"))
    before = F.sum("_sum").over(earlier.partitionBy("source_no").orderBy("_group"))
    sums = sums.select("source_no", "_group", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum("size").over(earlier.partitionBy("source_no", "_group").orderBy("key", "row"))
    placed = known.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(sums, ["source_no", "_group"])
    return placed.withColumn("start", F.col("_before") + F.col("_inside")).drop("_group", "_before", "_inside")


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Adds ``source_no`` and ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order, null last.  Targets
    share out the sum of all sizes; none is above ``max_repeats`` times its
    source's size, and what that leaves over goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1)
    rows = sources.withColumn("source_no", number).withColumn("_weight", weight.cast("double"))
    rows = rows.withColumn("_most", F.col("source_size") * float(max_repeats))
    # Sources reach their ceiling in this order as the share per weight rises.
    # The share is right where the next source stays below its own ceiling.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    full = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("_share", (F.sum("source_size").over(everything) - full) / open_weight)
    fits = F.when(F.col("_share") <= F.col("_most") / F.col("_weight"), F.col("_share"))
    target = F.least("_most", F.max(fits).over(everything) * F.col("_weight"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def mixed_pieces(placed: DataFrame, block_words: int = 512, shard_blocks: int = 1_024) -> DataFrame:
    """What each block of the mix takes from each document of :func:`place_documents`.

    Columns: ``row``, ``id``, ``key``, ``source``, ``shard``, ``slot``, ``at``
    (where the piece starts in the block), ``skip`` (words of the document
    before the piece) and ``words``.
    """
    first = F.expr(f"start div {block_words}")
    last = F.expr(f"(start + size - 1) div {block_words}")
    packed = placed.filter("size > 0").select(
        "row", "id", "key", "source", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block")
    )
    sources = placed.select("source_no", "source_size", "target").distinct()
    # Dealt by the join's keys here, the slots are sized by Spark as they are, not as the few rows they unfold from.
    slots = block_slots(sources, block_words, shard_blocks).repartition("source_no", "block")
    joined = packed.join(slots, ["source_no", "block"])
    head = F.col("block") * block_words
    begin, end = F.greatest("start", head), F.least(F.col("start") + F.col("size"), head + F.col("take"))
    return joined.select(
        "row", "id", "key", "source", "shard", "slot", (begin - head).alias("at"),
        (begin - F.col("start")).alias("skip"), (end - begin).alias("words"),
    ).filter("words > 0")


def block_slots(sources: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """The slots of the mix: ``source_no``, ``block``, ``take`` (words from its start), ``shard`` and ``slot``.

    Whole passes take every block of a source once.  The last pass takes the
    first blocks of its permutation until the target is reached to the word.
    """
    wanted, size, blocks = F.round("target").cast("bigint"), F.col("source_size"), F.col("blocks")
    plan = sources.filter("source_size > 0").select(
        "source_no", "source_size", wanted.alias("wanted"),
        F.expr(f"(source_size + {block_words - 1}) div {block_words}").alias("blocks"),
    )
    passes = F.expr("wanted div source_size")
    rest = F.expr("wanted % source_size")
    slots = passes * blocks + F.when(rest > 0, F.least(blocks, F.expr(f"(wanted % source_size) div {block_words}") + 2)).otherwise(0)
    plan = plan.withColumn("slots", slots).filter("slots > 0")
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {RUN_SLOTS}"))))
    runs = runs.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
    low = F.col("run") * RUN_SLOTS
    rows = runs.withColumn("ordinal", F.explode(F.sequence(low, F.least(low + RUN_SLOTS, F.col("slots")) - 1)))
    rows = rows.withColumn("turn", F.expr("ordinal div blocks")).withColumn("index", F.expr("ordinal % blocks"))
    rows = rows.withColumn("block", _shuffled(F.col("index"), blocks)).withColumn("_short", _shuffled(blocks - 1, blocks, back=True))
    lacking = blocks * block_words - size
    length = F.when(F.col("index") == F.col("_short"), block_words - lacking).otherwise(block_words)
    earlier = F.col("index") * block_words - F.when(F.col("index") > F.col("_short"), lacking).otherwise(0)
    take = F.when(F.col("turn") < passes, length).otherwise(F.least(length, rest - earlier))
    total = F.sum("slots").over(Window.partitionBy())
    shards = plan.select("source_no", F.ceil(total / shard_blocks).alias("shards"))
    draw = F.xxhash64(F.lit("shard"), "source_no", "ordinal")
    return rows.withColumn("take", take).filter("take > 0").join(shards, "source_no").select(
        "source_no", "block", "take", F.pmod(draw, "shards").alias("shard"),
        F.xxhash64(F.lit("slot"), "source_no", "ordinal").alias("slot"),
    )


def _shuffled(index: Column, count: Column, back: bool = False) -> Column:
    """Where a pseudorandom permutation of 0 to ``count`` - 1 sends ``index``, or what it sends there.

    Each round pairs up all numbers by a secret sum and swaps the pairs that a
    hash picks, so it undoes itself; the way back runs the rounds in reverse.
    There is one permutation per source and pass (``source_no``, ``turn``).
    """
    rounds = F.sequence(F.lit(_ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(_ROUNDS - 1))

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, "source_no", "turn"), count) - x, count)
        chosen = F.pmod(F.xxhash64(F.greatest(x, partner), turn, "source_no", "turn"), F.lit(2)) == 1
        return F.when(chosen, partner).otherwise(x)

    return F.aggregate(rounds, index.cast("bigint"), swap)


def _text_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column), F.col(text_column))
