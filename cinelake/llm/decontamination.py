"""Finding benchmark items inside documents, exact or slightly edited.

A document is compared with an item through windows as long as the item.
Windows and items get SimHash fingerprints of their words.  Cut into one block
more than the search radius has bits, two fingerprints within the radius agree
in at least one block, so a join on item, block number and block value finds
all of them.  The weighted similarity of five-word shingles then decides.

Only stretches of text that can hold an item are fingerprinted.  A window of
similarity m leaves at most the share 1 - m of the item's shingles out.  So it
has one of any few shingles that make up more than that share, and the item's
rarest ones are looked for: a phrase that many items share leads to none of
them.  Texts are not carried through that search; it needs places and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators.lineage import stage
from cinelake.sources.tables import read_table

SHINGLE_WORDS = 5
#: Bits in which the fingerprints of a window and its item may differ.  At a
#: similarity of 0.8 they differ in about ten of 64, with a deviation of three.
RADIUS = 20
#: Guards comparisons of shares against rounding.
_SLACK = 1e-6


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, at a similarity of 0.8 or more.

    Columns: ``doc_id``, ``item_id``, ``start_word``, ``n_words`` and
    ``similarity`` of the most similar window, one row per document and item.
    """
    docs = read_table(spark, source_dir, "documents")
    return benchmark_matches(docs, read_table(spark, source_dir, "benchmark"))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, min_similarity: float = 0.8,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The most similar window of every document for every benchmark item in it.

    ``items`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits in lower case, so case, punctuation and layout do not matter.
    Repeated shingles count as often as they come.  Null and empty texts, and
    items under five words, match nothing.  A repeated row of ``docs`` gives
    repeated matches; a repeated item does not.  Ids may be null.  Other
    columns are ignored.  ``docs`` is read twice.
    """
    known = items.select("item_id", _words(F.col("text")).alias("item")).filter(F.size("item") >= SHINGLE_WORDS)
    known = known.withColumn("item_key", F.xxhash64("item_id", "item")).dropDuplicates(["item_key"])
    known = stage(known.select("*", F.size("item").alias("n_words"), _shingles("item").alias("shingles")))

    text = F.col(text_column)
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("content")).alias("doc"), text.alias("text"))
    # Both results are written, so that Spark knows their sizes when it chooses how to join them with the texts.
    stretches = stage(_stretches(texts, stage(_rarest(known, min_similarity))))
    windows = _windows(_cut_out(texts.join(stretches, "doc")).join(known.select("item_key", "shingles"), "item_key"), min_similarity)
    return _verified(_near_items(windows, known), min_similarity).select(
        F.col("doc.id").alias(id_column), "item_id", F.col("start").alias("start_word"), "n_words", "similarity"
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of the five words from each place on; ``words`` has five or more."""
    return F.transform(_places(words), lambda place: _shingle(words, place))


def _places(words: str) -> Column:
    return F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)


def _shingle(words: str, place: Column) -> Column:
    return F.xxhash64(*(F.get(words, place + i) for i in range(SHINGLE_WORDS)))


def _rarest(items: DataFrame, min_similarity: float) -> DataFrame:
    """Of every item, the shingles in the fewest items, just enough that no match can lack them all."""
    each = items.select("item_key", "n_words", F.explode("shingles").alias("shingle"))
    each = each.groupBy("item_key", "n_words", "shingle").agg(F.count("*").alias("times"))
    ranked = each.join(each.groupBy("shingle").agg(F.count("*").alias("items")), "shingle")
    rarer = F.sum("times").over(Window.partitionBy("item_key").orderBy("items", "shingle")) - F.col("times")
    missable = (F.col("n_words") - (SHINGLE_WORDS - 1)) * (1 - min_similarity) + _SLACK
    return ranked.withColumn("rarer", rarer).filter(F.col("rarer") <= missable).select("item_key", "n_words", "shingle")


def _stretches(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where each document may hold an item: numbers of stretches as long as the item, in which a window may start.

    A window ends within the stretch after its own, so a shingle speaks for its own stretch and for the one before.
    """
    worded = texts.select("doc", _words(F.col("text")).alias("words")).filter(F.size("words") >= SHINGLE_WORDS)
    # Exploded places are hashed in compiled code, which is much faster than a function over an array.
    places = worded.select("doc", "words", F.explode(_places("words")).alias("place")).select(
        "doc", "place", _shingle("words", F.col("place")).alias("shingle")
    )
    own = F.floor(F.col("place") / F.col("n_words")).cast("int")
    return places.join(anchors, "shingle").select(
        "doc", "item_key", "n_words", F.explode(F.sequence(F.greatest(own - 1, F.lit(0)), own)).alias("stretch")
    ).distinct()


def _cut_out(stretches: DataFrame) -> DataFrame:
    """The words of each stretch and of the next one, once for repeated rows, which ``copies`` counts."""
    first = F.col("stretch") * F.col("n_words")
    return stretches.withColumn("words", _words(F.col("text"))).select(
        "doc", "item_key", "n_words", first.alias("first"), F.size("words").alias("length"),
        F.slice("words", first + 1, F.col("n_words") * 2).alias("near"),
    ).groupBy("doc", "item_key", "n_words", "first", "length").agg(F.first("near").alias("near"), F.count("*").alias("copies"))


def _windows(near: DataFrame, min_similarity: float) -> DataFrame:
    """The windows of each stretch with enough places that hold a shingle of the item, in whatever order.

    Where the document ends within a copy, the window that lines up with the copy ends there too.
    """
    n_words = F.col("n_words")
    held = F.transform(_shingles("near"), lambda shingle, place: F.struct(
        place.alias("place"), F.array_position("shingles", shingle).cast("int").alias("at")
    ))
    near = near.withColumn("held", F.filter(held, lambda hit: hit["at"] > 0))

    shingles = n_words - (SHINGLE_WORDS - 1)
    # With a and b shingles, similarity m needs m (a + b) / (1 + m) common ones, and m times the larger number at least.
    common = (F.least(n_words, F.col("length")) - (SHINGLE_WORDS - 1) + shingles) * (min_similarity / (1 + min_similarity)) - _SLACK
    least = shingles * min_similarity - _SLACK
    last = F.greatest(F.col("length") - n_words, F.lit(0)) - F.col("first")
    inside = lambda start: F.size(F.filter("held", lambda hit: (hit["place"] >= start) & (hit["place"] < start + shingles)))
    whole = F.filter(F.sequence(F.lit(0), n_words - 1), lambda start: (start <= last) & (inside(start) >= common))
    aligned = F.array_distinct(F.transform("held", lambda hit: hit["place"] - hit["at"] + 1))
    cut = F.filter(aligned, lambda start: (start > last) & (start >= 0) & (start < n_words) & (inside(start) >= least))
    starts = near.filter(F.size("held") >= least).withColumn("start", F.explode(F.concat(whole, cut)))
    return starts.select(
        "doc", "copies", "item_key", "n_words", (F.col("first") + F.col("start")).alias("start"),
        F.slice("near", F.col("start") + 1, n_words).alias("window"),
    )


def _fingerprint(words: str) -> Column:
    """64-bit SimHash of an array of words, repeats included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    sign = F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.struct(F.lit(0).cast("bigint").alias("bits"), hashes.alias("hashes")),
        lambda seen, bit: F.struct(
            seen["bits"].bitwiseOR(F.when(_ones(seen["hashes"], bit) * 2 > F.size(seen["hashes"]), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(0)).alias("bits"),
            seen["hashes"].alias("hashes"),
        ),
    )
    return sign["bits"]


def _ones(hashes: Column, bit: Column) -> Column:
    return F.size(F.filter(hashes, lambda h: F.call_function("shiftrightunsigned", h, bit).bitwiseAND(F.lit(1)) == 1))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in ``RADIUS`` + 1 blocks, as (number, value) rows."""
    count = RADIUS + 1
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [
        F.struct(
            F.lit(i).alias("number"),
            F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    return F.explode(F.array(*blocks))


def _near_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows whose fingerprint is within the radius of their item's."""
    left = windows.withColumn("print", _fingerprint("window")).withColumn("block", _blocks("print"))
    right = items.withColumn("item_print", _fingerprint("item")).withColumn("block", _blocks("item_print"))
    near = left.join(right.drop("n_words"), ["item_key", "block"]).filter(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    )
    return near.select("doc", "copies", "item_key", "item_id", "n_words", "start", "window", "shingles").dropDuplicates(["doc", "item_key", "start"])


def _verified(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The best window per document and item, by the exact weighted similarity of shingles, as often as the document comes."""
    keys = ["doc", "copies", "item_key", "item_id", "n_words", "start"]
    side = lambda shingles, mine: F.transform(shingles, lambda shingle: F.struct(
        shingle.alias("shingle"), F.lit(mine).alias("mine"), F.lit(1 - mine).alias("theirs")
    ))
    both = pairs.select(*keys, F.inline(F.concat(side(_shingles("window"), 1), side(F.col("shingles"), 0))))
    counts = both.groupBy(*keys, "shingle").agg(F.sum("mine").alias("mine"), F.sum("theirs").alias("theirs"))
    similarity = F.sum(F.least("mine", "theirs")) / F.sum(F.greatest("mine", "theirs"))
    scored = counts.groupBy(*keys).agg(similarity.alias("similarity")).filter(F.col("similarity") >= min_similarity)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start")))
    return scored.groupBy("doc", "copies", "item_id", "n_words").agg(best.alias("best")).select(
        "doc", "item_id", "n_words", "best.*", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    )
