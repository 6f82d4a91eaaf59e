"""URL filtering by host rules and by gradient-boosted trees over lexical features.

Rules decide the URLs they cover; the longest rule wins.  All other URLs are
judged by boosted trees that look only at how a URL is written.  The trees
learn from labelled URLs; where no others are given, the URLs that the rules
decide are the labels, so the verdict spreads from listed hosts to lookalikes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import read_table

#: The trees are fitted on at most about this many labelled URLs.
MAX_LABELLED = 20_000


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Rules that the page filter applies.
PAGE_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

_FEATURES = [
    "length", "host_length", "path_length", "host_depth", "path_depth", "digits", "host_digits", "hyphens",
    "parameters", "entropy", "secure", "fragment", "suffix_blocked", "suffix_known",
]


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block every page, by :data:`PAGE_RULES` and else by the trees.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``score``, the trees' probability of "block".
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def judge(
    urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url_column: str = "url"
) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``labelled`` has a URL column and ``verdict`` ("allow" or "block"); without
    it the rules label the URLs.  A null URL, or one without "://", has an empty
    host and path, fits no rule and is scored like any other.  Without labels of
    both kinds the only known verdict counts for all, or "allow" if there is
    none.  Rows stay as they are, repeated ones too; columns of ``urls`` that
    have one of the new names are replaced.
    """
    parsed = _parsed(urls, url_column)
    ruled = parsed.withColumns({"rule": _longest(rules, "name"), "_ruled": _longest(rules, "verdict")})
    known = ruled.select(url_column, "host", "path", F.col("_ruled").alias("verdict"))
    if labelled is not None:
        known = _parsed(labelled.select(url_column, "verdict"), url_column)
    known = known.filter(F.col("verdict").isin("allow", "block")).withColumn("_label", (F.col("verdict") == "block").cast("double"))
    suffixes = known.groupBy(_suffix("host").alias("_suffix")).agg(F.sum("_label").alias("_blocked"), F.count("*").alias("_seen"))
    totals = known.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if totals[1] in (0, totals[0]):
        score = F.lit(1.0 if totals[1] else 0.0)
        scored = ruled.withColumn("score", score)
    else:
        every = max(1, totals[0] // MAX_LABELLED)
        sample = known.filter(F.pmod(F.xxhash64(url_column), F.lit(every)) == 0)
        model = _fit(_with_features(sample, suffixes, url_column))
        scored = model.transform(_with_features(ruled, suffixes, url_column))
        scored = scored.withColumn("score", vector_to_array("_chances")[1])
    verdict = F.coalesce("_ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "score", "verdict")]
    return scored.withColumn("verdict", verdict).select(*columns, "host", "path", "rule", "score", "verdict")


def _parsed(urls: DataFrame, url_column: str) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``."""
    url = F.coalesce(url_column, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(host, letters, letters.lower()), "path": path})


def _longest(rules: Sequence[Rule], field: str) -> Column:
    """A field of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, getattr(rule, field)).otherwise(found)
    return found


def _suffix(host: str) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _with_features(urls: DataFrame, suffixes: DataFrame, url_column: str) -> DataFrame:
    """Adds the lexical features of every URL and the labels seen under its suffix."""
    url, host, path = F.coalesce(url_column, F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    characters = F.filter(F.split(F.lower(url), ""), lambda c: c != "")
    size = F.greatest(F.length(url), F.lit(1))

    def information(c: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(F.lower(url), c, F.lit("")))) / size
        return -share * F.log2(F.greatest(share, F.lit(1e-9)))

    seen = F.coalesce("_seen", F.lit(0))
    features = {
        "length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": count(host, r"\."), "path_depth": count(path, "/"),
        "digits": count(url, "[0-9]") / size, "host_digits": count(host, "[0-9]"), "hyphens": count(host, "-"),
        "parameters": F.when(url.contains("?"), 1 + count(F.regexp_replace(url, r"(?s)^[^?]*", ""), "&")).otherwise(0),
        "entropy": F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + information(c)),
        "secure": url.startswith("https:"), "fragment": url.contains("#"),
        # A suffix with few labels stays near one half.
        "suffix_blocked": (F.coalesce("_blocked", F.lit(0.0)) + 1) / (seen + 2), "suffix_known": F.least(seen, F.lit(10)),
    }
    joined = urls.join(suffixes, _suffix("host") == F.col("_suffix"), "left")
    return joined.withColumns({f"_{name}": value.cast("double") for name, value in features.items()}).drop("_suffix", "_blocked", "_seen")


def _fit(rows: DataFrame) -> PipelineModel:
    columns = VectorAssembler(inputCols=[f"_{name}" for name in _FEATURES], outputCol="_features")
    trees = GBTClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_guess", maxIter=10, maxDepth=4, maxBins=32, seed=5
    )
    trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_chances")
    return Pipeline(stages=[columns, trees]).fit(rows)
