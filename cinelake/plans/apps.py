"""App store reports over scraped listing rows.

Cleaning turns installs, reviews and price text into numbers and written-out
update dates into dates, drops malformed rows, and keeps one best row per app.
The reports then rank, share out and price the cleaned apps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import digits_only, dollars, parse_date, strip_chars
from cinelake.functions.dates import WRITTEN_DATE
from cinelake.operators.aggregate import collapse_rare
from cinelake.operators.dedup import best_per_key
from cinelake.operators.ranking import number_rows, top_k, top_k_with_ties
from cinelake.sources.files import text_schema
from cinelake.sources.raw_zone import read_untidy_csv
from cinelake.sources.tables import read_table

LISTING_COLUMNS = [
    "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]

# Which row of an app to keep: most installs, latest update, most reviews,
# then the greatest version texts; nulls rank lowest.
KEEP_PRIORITY = ["installs", "last_updated", "reviews", "current_ver", "android_ver"]


def parse_numbers(raw: DataFrame) -> DataFrame:
    """Typed listing rows; rows whose installs or reviews are not whole numbers drop.

    installs loses its ``+`` and commas; price loses ``$`` and commas (null when
    it still does not read as a number); last_updated is parsed from text such
    as ``January 7, 2018``.  Columns beyond the listing's own are carried along.
    """
    installs_text = strip_chars(F.col("installs"), "+,")
    kept = raw.where(digits_only(installs_text) & digits_only(F.col("reviews")))
    return kept.select(
        "app",
        "category",
        F.col("rating").try_cast("double").alias("rating"),
        F.col("reviews").try_cast("bigint").alias("reviews"),
        "size",
        installs_text.try_cast("bigint").alias("installs"),
        "type",
        strip_chars(F.col("price"), "$,").try_cast("double").alias("price"),
        "content_rating",
        "genres",
        parse_date(F.col("last_updated"), WRITTEN_DATE).alias("last_updated"),
        "current_ver",
        "android_ver",
        *[c for c in raw.columns if c not in LISTING_COLUMNS],
    )


def read_listings(spark: SparkSession, path: str, null_value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The scraped listing from its CSV export, every column as text, and its malformed lines."""
    return read_untidy_csv(spark, path, text_schema(LISTING_COLUMNS), null_value=null_value)


def keep_best_row(typed: DataFrame) -> DataFrame:
    """One row per app name under the keep priority; remaining ties go to the greatest other columns."""
    others = [c for c in LISTING_COLUMNS if c not in KEEP_PRIORITY and c != "app"]
    order = [F.col(c).desc_nulls_last() for c in KEEP_PRIORITY + others]
    return best_per_key(typed, ["app"], order)


def clean_listings(raw: DataFrame) -> DataFrame:
    """The cleaned app table: typed numbers and dates, one row per app."""
    return keep_best_row(parse_numbers(raw)).select(*LISTING_COLUMNS)


def category_share(clean: DataFrame, threshold_pct: float = 2.0, label: str = "OTHER") -> DataFrame:
    """Apps per category with categories under ``threshold_pct`` percent merged into ``label``."""
    return collapse_rare(clean, "category", "apps", threshold_pct, label).select("category", "apps", "share")


def leaders(clean: DataFrame, column: str, k: int) -> DataFrame:
    """Every app at or above the ``k``-th largest value of ``column``, ties kept."""
    return top_k_with_ties(clean, column, k).select("app", column)


def most_reviewed(clean: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("reviews").desc_nulls_last(), F.col("app").asc()]
    return top_k(clean, order, k).select("position", "app", "reviews")


def best_rated(clean: DataFrame, k: int = 20) -> DataFrame:
    order = [
        F.col("rating").desc_nulls_last(),
        F.col("reviews").desc_nulls_last(),
        F.col("installs").desc_nulls_last(),
        F.col("app").asc(),
    ]
    return top_k(clean, order, k).select("position", "app", "rating", "reviews", "installs")


def most_expensive(raw: DataFrame) -> DataFrame:
    """Distinct paid (app, price) pairs at the highest price, from uncleaned rows."""
    priced = (
        raw.where(F.col("type") == "Paid")
        .select("app", strip_chars(F.col("price"), "$,").try_cast("double").alias("price"))
        .where(F.col("price").isNotNull())
        .distinct()
    )
    top = priced.agg(F.max("price")).scalar()
    return priced.where(F.col("price") == top)


def with_content_rating(clean: DataFrame, label: str = "Mature 17+") -> DataFrame:
    return clean.agg(F.count_if(F.col("content_rating") == label).alias("apps")).select(
        F.lit(label).alias("content_rating"), "apps"
    )


def _decimal_price(c: Column) -> Column:
    return strip_chars(c, "$,").try_cast("decimal(18,6)")


def category_revenue(raw: DataFrame, lo: float = 5, hi: float = 10) -> DataFrame:
    """Estimated revenue (installs x price) of paid apps priced in [lo, hi], per category.

    Paid rows are deduplicated before the price band is applied.  Money is
    summed in exact decimals and rendered as ``$1,234.50``.
    """
    typed = parse_numbers(raw.withColumn("__price_text", F.col("price")))
    paid = typed.where(F.col("type") == "Paid")
    one_per_app = keep_best_row(paid)
    priced = one_per_app.withColumn("__price", _decimal_price(F.col("__price_text"))).where(
        F.col("__price").between(F.lit(lo).cast("decimal(18,6)"), F.lit(hi).cast("decimal(18,6)"))
    )
    per_category = priced.groupBy("category").agg(
        F.sum(F.col("installs").cast("decimal(20,0)") * F.col("__price")).alias("__total"),
        F.count(F.lit(1)).alias("apps"),
    )
    # Decimal division rounds, so the quotient is taken apart: whole cents by
    # integer division, half up, and for the order the rest over the count.
    micros = (F.col("__total") * 1_000_000).cast("decimal(38,0)")
    per_category = per_category.withColumn("__micros", micros)
    cents = F.expr("(2 * __micros + 10000 * apps) div (20000 * apps)")
    whole = F.expr("__micros div apps")
    rest = F.expr("CAST(__micros % apps AS decimal(18,0)) / CAST(apps AS decimal(18,0))")
    ranked = per_category.select(
        "category",
        F.col("__total").cast("decimal(38,2)").alias("total_revenue"),
        "apps",
        (cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(38,2)").alias("revenue_per_app"),
        whole.alias("__whole"),
        rest.alias("__rest"),
    )
    order = [F.col("__whole").desc(), F.col("__rest").desc(), F.col("total_revenue").desc(), F.col("category").asc()]
    numbered = number_rows(ranked, order)
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "category",
        "total_revenue",
        "apps",
        "revenue_per_app",
        dollars(F.col("total_revenue")).alias("total_text"),
        dollars(F.col("revenue_per_app")).alias("per_app_text"),
    )


def above_mean_price(clean: DataFrame) -> DataFrame:
    """Paid apps priced strictly above the mean paid price, cheapest first."""
    paid = clean.where((F.col("type") == "Paid") & F.col("price").isNotNull())
    price = F.col("price").cast("decimal(18,6)")
    total, count = paid.agg(F.sum(price), F.count("price")).first()
    # price > total / count, without rounding the mean.
    above = paid.where(price * F.lit(count) > F.lit(total)).select("app", "price")
    numbered = number_rows(above, [F.col("price").asc(), F.col("app").asc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "app", "price")


# Queries over a source folder -------------------------------------------------


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "app_listings")


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_listings(_raw(spark, source_dir))


def apps_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir)


def apps_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share(_clean(spark, source_dir))


def apps_leaders_installs(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaders(_clean(spark, source_dir), "installs", 5)


def apps_leaders_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return leaders(_clean(spark, source_dir), "reviews", 10)


def apps_top_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_reviewed(_clean(spark, source_dir))


def apps_best_rated(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_rated(_clean(spark, source_dir))


def apps_most_expensive(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_expensive(_raw(spark, source_dir))


def apps_with_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_content_rating(_clean(spark, source_dir))


def apps_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue(_raw(spark, source_dir))


def apps_above_mean_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_mean_price(_clean(spark, source_dir))


# Reference statements (DuckDB) over the input tables, used by the tests ------

_TYPED_LISTINGS_SQL = """
SELECT app, category, CAST(rating AS DOUBLE) AS rating, TRY_CAST(reviews AS BIGINT) AS reviews, size,
       TRY_CAST(regexp_replace(installs, '[+,]', '', 'g') AS BIGINT) AS installs, type,
       TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price, content_rating, genres,
       CAST(try_strptime(last_updated, '%B %d, %Y') AS DATE) AS last_updated, current_ver, android_ver,
       price AS price_text
FROM app_listings
WHERE coalesce(regexp_full_match(regexp_replace(installs, '[+,]', '', 'g'), '[0-9]+'), false)
  AND coalesce(regexp_full_match(reviews, '[0-9]+'), false)
"""

_KEEP_ORDER = """installs DESC NULLS LAST, last_updated DESC NULLS LAST, reviews DESC NULLS LAST,
  current_ver DESC NULLS LAST, android_ver DESC NULLS LAST, category DESC NULLS LAST, rating DESC NULLS LAST,
  size DESC NULLS LAST, type DESC NULLS LAST, price DESC NULLS LAST, content_rating DESC NULLS LAST,
  genres DESC NULLS LAST"""

CLEAN_LISTINGS_SQL = f"""
SELECT app, category, rating, reviews, size, installs, type, price, content_rating, genres, last_updated,
       current_ver, android_ver
FROM ({_TYPED_LISTINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY app ORDER BY {_KEEP_ORDER}) = 1
"""

CATEGORY_SHARE_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
counts AS (SELECT category, count(*) AS apps FROM c GROUP BY category),
relabelled AS (
  SELECT CASE WHEN 100.0 * apps / (SELECT count(*) FROM c) < 2 THEN 'OTHER' ELSE category END AS category, apps
  FROM counts
)
SELECT category, CAST(sum(apps) AS BIGINT) AS apps, 100.0 * sum(apps) / (SELECT count(*) FROM c) AS share
FROM relabelled GROUP BY category
"""


def _leaders_sql(column: str, k: int) -> str:
    return f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
SELECT app, {column} FROM c
WHERE {column} >= (SELECT min({column}) FROM (SELECT {column} FROM c WHERE {column} IS NOT NULL
                                               ORDER BY {column} DESC LIMIT {k}))
"""


INSTALL_LEADERS_SQL = _leaders_sql("installs", 5)
REVIEW_LEADERS_SQL = _leaders_sql("reviews", 10)

MOST_REVIEWED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC NULLS LAST, app) AS INTEGER) AS position, app, reviews
FROM ({CLEAN_LISTINGS_SQL}) ORDER BY reviews DESC NULLS LAST, app LIMIT 10
"""

BEST_RATED_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS position, app, rating, reviews, installs
FROM ({CLEAN_LISTINGS_SQL})
WINDOW w AS (ORDER BY rating DESC NULLS LAST, reviews DESC NULLS LAST, installs DESC NULLS LAST, app)
QUALIFY position <= 20
"""

MOST_EXPENSIVE_SQL = """
WITH p AS (
  SELECT DISTINCT app, TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS price
  FROM app_listings WHERE type = 'Paid'
)
SELECT app, price FROM p WHERE price = (SELECT max(price) FROM p)
"""

CONTENT_RATING_COUNT_SQL = f"""
SELECT 'Mature 17+' AS content_rating, count(*) FILTER (WHERE content_rating = 'Mature 17+') AS apps
FROM ({CLEAN_LISTINGS_SQL})
"""

CATEGORY_REVENUE_SQL = f"""
WITH paid AS (
  SELECT * FROM ({_TYPED_LISTINGS_SQL}) WHERE type = 'Paid'
  QUALIFY row_number() OVER (PARTITION BY app ORDER BY {_KEEP_ORDER}) = 1
), priced AS (
  SELECT *, TRY_CAST(regexp_replace(price_text, '[$,]', '', 'g') AS DECIMAL(18,6)) AS p FROM paid
), per AS (
  SELECT category, sum(CAST(installs AS DECIMAL(20,0)) * p) AS total, count(*) AS apps
  FROM priced WHERE p BETWEEN 5 AND 10 GROUP BY category
)
, exact AS (
  -- Revenue per app half-up to cents, in integers: (2 * cents + apps) // (2 * apps).
  SELECT *, CAST(CAST((CAST(total * 100 AS HUGEINT) * 2 + apps) // (2 * apps) AS DECIMAL(38, 0))
                 * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) AS per_app
  FROM per
)
SELECT CAST(row_number() OVER (ORDER BY CAST(total AS DOUBLE) / apps DESC, total DESC, category) AS INTEGER) AS position,
       category, CAST(total AS DECIMAL(38,2)) AS total_revenue, apps, per_app AS revenue_per_app,
       '$' || format('{{:,.2f}}', CAST(total AS DOUBLE)) AS total_text,
       '$' || format('{{:,.2f}}', CAST(per_app AS DOUBLE)) AS per_app_text
FROM exact
"""

ABOVE_MEAN_PRICE_SQL = f"""
WITH paid AS (SELECT app, price FROM ({CLEAN_LISTINGS_SQL}) WHERE type = 'Paid' AND price IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY price, app) AS INTEGER) AS position, app, price
FROM paid WHERE CAST(price AS DECIMAL(18,6)) * (SELECT count(*) FROM paid) > (SELECT sum(CAST(price AS DECIMAL(18,6))) FROM paid)
"""
