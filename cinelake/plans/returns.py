"""Return on budget over landed films: per genre combination and per cast member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import date_literal, null_if_missing, parse_date
from cinelake.operators.dedup import latest_per_key
from cinelake.sources.tables import read_table


def films_with_revenue(details: DataFrame) -> DataFrame:
    """The latest record of every film that has earned anything."""
    columns = details.select("id", "imdb_id", "release_date", "genres", "budget", "revenue", "landed_at")
    return latest_per_key(columns, ["id"]).where("revenue > 0")


def _totals() -> list[Column]:
    return [
        F.count("*").alias("filmes"), F.count_if(F.col("revenue") > F.col("budget")).alias("lucrativos"),
        F.sum(F.col("revenue") - F.col("budget")).alias("total_lucro"), F.sum("budget").alias("total_orcamento"),
    ]


def _with_return(totals: DataFrame) -> DataFrame:
    """Adds 100 * total profit / total budget, null without a budget."""
    return totals.withColumn("retorno_pct", F.try_divide(100.0 * F.col("total_lucro"), F.col("total_orcamento").cast("double")))


def returns_by_combination(details: DataFrame, anchor: str = "Science Fiction", since: dt.date | str = "2001-01-01") -> DataFrame:
    """Totals per exact set of genres that holds ``anchor``, over films released from ``since`` on."""
    names = F.filter(F.transform("genres", lambda g: F.trim(g["name"])), lambda name: name != "")
    films = films_with_revenue(details).withColumn("names", F.array_sort(F.array_distinct(names)))
    day = F.when(F.col("release_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), parse_date(F.col("release_date")))
    chosen = films.where((day >= date_literal(since)) & F.array_contains("names", anchor))
    return _with_return(chosen.groupBy(F.concat_ws(",", "names").alias("generos")).agg(*_totals()))


def returns_by_artist(details: DataFrame, cast: DataFrame) -> DataFrame:
    """Totals per cast member, told apart by birth year; each film counts once."""
    artists = cast.select(
        F.col("id").alias("imdb_id"), "nomeArtista",
        F.when(F.trim("anoNascimento") != "", null_if_missing(F.col("anoNascimento"))).alias("anoNascimento"),
    ).where((F.trim("nomeArtista") != "") & (F.col("nomeArtista") != "\\N")).distinct()
    films = films_with_revenue(details).select("imdb_id", "budget", "revenue")
    return _with_return(artists.join(films, "imdb_id").groupBy("nomeArtista", "anoNascimento").agg(*_totals()))


# Queries over a source folder -------------------------------------------------


def genre_combination_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which combinations with Science Fiction are a safe investment."""
    return returns_by_combination(read_table(spark, source_dir, "movie_details"))


def artist_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which cast members appear in profitable films."""
    return returns_by_artist(read_table(spark, source_dir, "movie_details"), read_table(spark, source_dir, "local_movies"))


# Reference statements ---------------------------------------------------------

COMBINATION_RETURNS_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM movie_details ORDER BY id, landed_at DESC),
f AS (
  SELECT *, list_sort(list_distinct(list_filter(list_transform(genres, lambda g: trim(g.name)), lambda n: n <> ''))) AS names
  FROM m WHERE revenue > 0 AND TRY_CAST(release_date AS DATE) >= DATE '2001-01-01')
SELECT array_to_string(names, ','), count(*), count(*) FILTER (revenue > budget), sum(revenue - budget), sum(budget),
  100.0::DOUBLE * sum(revenue - budget) / nullif(sum(budget), 0)
FROM f WHERE list_contains(names, 'Science Fiction') GROUP BY 1
"""

ARTIST_RETURNS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (id) * FROM movie_details ORDER BY id, landed_at DESC),
p AS (
  SELECT DISTINCT m.id, budget, revenue, nomeArtista AS name,
    CASE WHEN trim(anoNascimento) NOT IN ('', '\N') THEN anoNascimento END AS born
  FROM m JOIN local_movies l ON l.id = m.imdb_id WHERE revenue > 0 AND trim(nomeArtista) NOT IN ('', '\N'))
SELECT name, born, count(*), count(*) FILTER (revenue > budget), sum(revenue - budget), sum(budget),
  100.0::DOUBLE * sum(revenue - budget) / nullif(sum(budget), 0)
FROM p GROUP BY name, born
"""
