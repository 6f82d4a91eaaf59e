"""Reports over the actor box-office table, read from an untidy CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.aggregate import exact_mean
from cinelake.operators.ranking import number_rows
from cinelake.sources.files import ACTOR_CSV_SCHEMA
from cinelake.sources.raw_zone import read_untidy_csv
from cinelake.sources.sinks import write_lines
from cinelake.sources.tables import read_table

MONEY = "decimal(10,2)"


def type_actor_rows(raw: DataFrame) -> DataFrame:
    """Typed actor rows: numbers trimmed and parsed, null when they still do not parse."""
    return raw.select(
        "actor",
        F.trim("total_gross").try_cast(MONEY).alias("total_gross"),
        F.trim("number_of_movies").try_cast("int").alias("number_of_movies"),
        F.trim("average_per_movie").try_cast(MONEY).alias("average_per_movie"),
        "top_movie",
        F.trim("gross").try_cast(MONEY).alias("gross"),
    )


def read_actor_csv(spark: SparkSession, path: str, null_value: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the actor CSV export, and its malformed lines."""
    rows, malformed = read_untidy_csv(spark, path, ACTOR_CSV_SCHEMA, null_value=null_value)
    return type_actor_rows(rows), malformed


def arg_max(actors: DataFrame, column: str) -> DataFrame:
    """The actor with the largest non-null ``column``; ties go to the smallest name."""
    return (
        actors.where(F.col(column).isNotNull())
        .orderBy(F.col(column).desc(), F.col("actor").asc())
        .limit(1)
        .select("actor", column)
    )


def mean_top_gross(actors: DataFrame) -> DataFrame:
    """Mean gross of the distinct number-one films, each counted once (its row with the smallest actor)."""
    films = actors.where(F.col("top_movie").isNotNull()).groupBy("top_movie").agg(F.min_by("gross", "actor").alias("gross"))
    return films.agg(
        F.count("top_movie").alias("films"), exact_mean("gross").alias("mean_gross")
    )


def top_film_counts(actors: DataFrame) -> DataFrame:
    counts = actors.where(F.col("top_movie").isNotNull()).groupBy("top_movie").agg(
        F.count(F.lit(1)).alias("count")
    )
    numbered = number_rows(counts, [F.col("count").desc(), F.col("top_movie").asc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "top_movie", "count")


def gross_ranking(actors: DataFrame) -> DataFrame:
    """Every actor by total gross (nulls last), as report lines such as ``Name - 4871.70``."""
    numbered = number_rows(actors, [F.col("total_gross").desc_nulls_last(), F.col("actor").asc()])
    line = F.concat(F.col("actor"), F.lit(" - "), F.col("total_gross").cast("string"))
    return numbered.select(
        F.col("position").cast("int").alias("position"), "actor", "total_gross", line.alias("line")
    )


def write_gross_report(ranking: DataFrame, path: str) -> None:
    """Writes the ranking's lines, in position order, as one text report."""
    write_lines(ranking, path, "line", [F.col("position").asc()])


# Queries over a source folder -------------------------------------------------


def _actors(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_actor_rows(read_table(spark, source_dir, "actor_grosses"))


def actors_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return _actors(spark, source_dir)


def actor_most_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return arg_max(_actors(spark, source_dir), "number_of_movies")


def actor_best_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return arg_max(_actors(spark, source_dir), "average_per_movie")


def actor_mean_top_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    return mean_top_gross(_actors(spark, source_dir))


def actor_top_film_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_film_counts(_actors(spark, source_dir))


def actor_gross_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return gross_ranking(_actors(spark, source_dir))


# Reference statements (DuckDB) over the input tables, used by the tests ------

TYPED_ACTORS_SQL = """
SELECT actor, TRY_CAST(trim(total_gross) AS DECIMAL(10,2)) AS total_gross,
       TRY_CAST(trim(number_of_movies) AS INTEGER) AS number_of_movies,
       TRY_CAST(trim(average_per_movie) AS DECIMAL(10,2)) AS average_per_movie, top_movie,
       TRY_CAST(trim(gross) AS DECIMAL(10,2)) AS gross
FROM actor_grosses
"""

MOST_FILMS_SQL = f"""
SELECT actor, number_of_movies FROM ({TYPED_ACTORS_SQL}) WHERE number_of_movies IS NOT NULL
ORDER BY number_of_movies DESC, actor LIMIT 1
"""

BEST_AVERAGE_SQL = f"""
SELECT actor, average_per_movie FROM ({TYPED_ACTORS_SQL}) WHERE average_per_movie IS NOT NULL
ORDER BY average_per_movie DESC, actor LIMIT 1
"""

MEAN_TOP_GROSS_SQL = f"""
SELECT count(top_movie) AS films, CAST(sum(gross) AS DOUBLE) / count(gross) AS mean_gross
FROM (SELECT top_movie, arg_min(gross, actor) AS gross FROM ({TYPED_ACTORS_SQL}) GROUP BY top_movie)
"""

TOP_FILM_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, top_movie) AS INTEGER) AS position, top_movie,
       count(*) AS count
FROM ({TYPED_ACTORS_SQL}) WHERE top_movie IS NOT NULL GROUP BY top_movie
"""

GROSS_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_gross DESC NULLS LAST, actor) AS INTEGER) AS position, actor,
       total_gross, actor || ' - ' || CAST(total_gross AS VARCHAR) AS line
FROM ({TYPED_ACTORS_SQL})
"""
