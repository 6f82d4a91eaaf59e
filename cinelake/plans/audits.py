"""What the lake holds and what it lost: table versions, film states, titles that reach no star, missing ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import join_names, text_number, year_of_text
from cinelake.operators.dedup import latest_per_key
from cinelake.sources.tables import read_table


def committed_versions(log: DataFrame) -> DataFrame:
    """Every committed version of a table, when it was replaced, and whether readers see it.

    Each commit replaces the one before it, even when it stands for an older
    date.  A version logged as committed more than once counts from its first entry.
    """
    commits = log.where(F.col("status") == "committed").groupBy("table_name", "run_date", "version").agg(
        F.min(F.struct("logged_at", "entry_id", "row_count")).alias("entry")
    )
    commits = commits.select(
        "table_name", "run_date", "version", F.col("entry.logged_at").alias("committed_at"), "entry.row_count"
    )
    following = Window.partitionBy("table_name").orderBy("committed_at", "version", "run_date")
    return commits.select(
        "*", F.lead("committed_at").over(following).alias("replaced_at"),
        F.lead(F.lit(False), 1, True).over(following).alias("seen_by_readers"),
    )


def run_log_entries(run_log: DataFrame) -> DataFrame:
    """The lake's own run log in the form that :func:`committed_versions` reads; commit times number the versions."""
    number = F.unix_micros("committed_at")
    return run_log.select(
        number.alias("entry_id"), F.col("committed_at").cast("timestamp_ntz").alias("logged_at"), F.col("as_of").alias("run_date"),
        "table_name", number.alias("version"), F.lit("committed").alias("status"), "row_count",
    )


def film_states(details: DataFrame) -> DataFrame:
    """Every state of a film's landed details with the time it held; an open end is the current state."""
    fields = {
        "imdb_id": F.col("imdb_id"), "tituloPrincipal": F.col("title"), "tituloOriginal": F.col("original_title"),
        "dataLancamento": F.col("release_date"), "genero": join_names(F.col("genres")),
        "orcamento": F.col("budget"), "receita": F.col("revenue"),
    }
    records = details.select(
        F.col("id").alias("movie_id"), F.col("landed_at").alias("valido_de"), F.struct(*[c.alias(n) for n, c in fields.items()]).alias("state")
    ).dropDuplicates(["movie_id", "valido_de"])
    by_time = Window.partitionBy("movie_id").orderBy("valido_de")
    changes = records.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("movie_id", "valido_de", F.lead("valido_de").over(by_time).alias("valido_ate"), "state.*")


def _latest_ids(external_ids: DataFrame) -> DataFrame:
    return latest_per_key(external_ids.select("id", "imdb_id", "landed_at"), ["id"]).select("id", "imdb_id", F.lit(True).alias("known"))


def _local_titles(movies: DataFrame, series: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of the local exports, with their kind."""
    return movies.select(F.lit("movie").alias("kind"), *columns).union(series.select(F.lit("series").alias("kind"), *columns)).distinct()


def titles_outside_stars(
    movies: DataFrame, series: DataFrame, external_ids: DataFrame, local_movies: DataFrame, local_series: DataFrame
) -> DataFrame:
    """Landed and local titles that are in no fact table, each with the reason.

    A landed title is judged by its latest record.  A local title is in a star
    if a landed one with its id is.
    """
    films = latest_per_key(movies.select("id", "imdb_id", "revenue", "landed_at"), ["id"]).select(
        F.lit("movie").alias("kind"), "id", "imdb_id", F.when(F.coalesce("revenue", F.lit(0)) <= 0, "no_revenue").alias("reason")
    )
    shows = latest_per_key(series.select("id", "popularity", "landed_at"), ["id"]).join(_latest_ids(external_ids), "id", "left")
    shows = shows.select(
        F.lit("series").alias("kind"), "id", "imdb_id",
        F.when(F.col("known").isNull(), "no_external_id").when(F.col("popularity").isNull(), "no_popularity").alias("reason"),
    )
    landed = films.union(shows)
    reached = landed.where("imdb_id IS NOT NULL").groupBy("kind", F.col("imdb_id").alias("id")).agg(
        F.max(F.col("reason").isNull()).alias("in_star")
    )
    local = _local_titles(local_movies, local_series, "id").join(reached, ["kind", "id"], "left").where("in_star IS NOT TRUE")
    return landed.where("reason IS NOT NULL").select(
        "kind", F.lit("api").alias("source"), F.col("id").cast("string").alias("title_id"), "reason"
    ).union(local.select(
        "kind", F.lit("local"), "id", F.when(F.col("in_star").isNull(), "no_api_title").otherwise("api_title_left_out")
    ))


def _title_key(title: Column) -> Column:
    """A title without regard to case and white space; null if blank."""
    plain = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def recovered_ids(
    movies: DataFrame, series: DataFrame, external_ids: DataFrame, local_movies: DataFrame, local_series: DataFrame
) -> DataFrame:
    """Landed titles without an imdb id, and the id of the one local title with their name and year.

    An id is given only if no other landed title has it or could claim it.
    Both sides are reduced to counts per title and year before they meet, so a
    common title does not multiply rows.
    """
    films = latest_per_key(movies.select("id", "imdb_id", "title", "release_date", "landed_at"), ["id"])
    shows = latest_per_key(series.select("id", "name", "first_air_date", "landed_at"), ["id"])
    ids = _latest_ids(external_ids)
    landed = films.select(F.lit("movie").alias("kind"), "id", "imdb_id", _title_key(F.col("title")).alias("title"), year_of_text(F.col("release_date")).alias("year")).union(
        shows.join(ids, "id", "left").select(F.lit("series"), "id", "imdb_id", _title_key(F.col("name")), year_of_text(F.col("first_air_date")))
    )
    missing = landed.where(F.coalesce(F.trim("imdb_id"), F.lit("")) == "").drop("imdb_id")
    taken = films.select("imdb_id").union(ids.select("imdb_id")).where("imdb_id IS NOT NULL").distinct()

    key = ["kind", "title", "year"]
    free = _local_titles(local_movies, local_series, "id", "tituloPincipal", "anoLancamento").select(
        "kind", F.col("id").alias("local_id"), _title_key(F.col("tituloPincipal")).alias("title"),
        text_number(F.col("anoLancamento")).alias("year"),
    ).distinct().join(taken, F.col("local_id") == F.col("imdb_id"), "left_anti")
    claimed = free.join(missing.groupBy(*key).agg(F.count("*").alias("claims")), key)
    claims = claimed.groupBy("kind", "local_id").agg(F.sum("claims").alias("all_claims"))
    found = claimed.join(claims, ["kind", "local_id"]).groupBy(*key).agg(
        F.count("*").alias("found"), F.min("local_id").alias("local_id"), F.max("all_claims").alias("all_claims")
    )
    return missing.join(found, key, "left").select(
        "kind", "id", F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when((F.col("found") == 1) & (F.col("all_claims") == 1), F.col("local_id")).alias("imdb_id"),
    )


# Queries over a source folder -------------------------------------------------

_TITLE_TABLES = ("movie_details", "series_details", "series_external_ids", "local_movies", "local_series")


def lake_table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Committed versions from the run log, to audit what each refresh wrote."""
    return committed_versions(read_table(spark, source_dir, "refresh_log"))


def movie_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film states over time, so that past reports can be repeated."""
    return film_states(read_table(spark, source_dir, "movie_details"))


def titles_left_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles that the stars do not show, to explain gaps in reports."""
    return titles_outside_stars(*(read_table(spark, source_dir, name) for name in _TITLE_TABLES))


def recover_imdb_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imdb ids for landed titles that lack one, so that they join the local titles."""
    return recovered_ids(*(read_table(spark, source_dir, name) for name in _TITLE_TABLES))


# Reference statements ---------------------------------------------------------

COMMITTED_VERSIONS_SQL = """
WITH c AS (
  SELECT table_name, run_date, version, logged_at AS committed_at, row_count FROM refresh_log WHERE status = 'committed'
  QUALIFY row_number() OVER (PARTITION BY table_name, run_date, version ORDER BY logged_at, entry_id) = 1)
SELECT *, lead(committed_at) OVER w AS replaced_at, row_number() OVER w = count(*) OVER (PARTITION BY table_name) AS seen
FROM c WINDOW w AS (PARTITION BY table_name ORDER BY committed_at, version, run_date)
"""

FILM_STATES_SQL = """
WITH r AS (
  SELECT DISTINCT id, landed_at, imdb_id, title, original_title, release_date,
    array_to_string(list_transform(genres, lambda g: g.name), ',') AS genero, budget, revenue FROM movie_details),
s AS (
  SELECT *, row(imdb_id, title, original_title, release_date, genero, budget, revenue) AS st FROM r),
f AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY id ORDER BY landed_at)
  QUALIFY row_number() OVER w = 1 OR st IS DISTINCT FROM lag(st) OVER w)
SELECT id, landed_at, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at), imdb_id, title, original_title,
  release_date, genero, budget, revenue FROM f
"""

TITLES_OUTSIDE_STARS_SQL = """
WITH m AS (SELECT DISTINCT ON (id) id, imdb_id, revenue FROM movie_details ORDER BY id, landed_at DESC),
e AS (SELECT DISTINCT ON (id) id, imdb_id FROM series_external_ids ORDER BY id, landed_at DESC),
s AS (SELECT DISTINCT ON (id) id, popularity FROM series_details ORDER BY id, landed_at DESC),
api AS (
  SELECT 'movie' AS kind, id, imdb_id, CASE WHEN revenue > 0 THEN NULL ELSE 'no_revenue' END AS reason FROM m
  UNION ALL
  SELECT 'series', s.id, e.imdb_id, CASE WHEN e.id IS NULL THEN 'no_external_id' WHEN popularity IS NULL THEN 'no_popularity' END
  FROM s LEFT JOIN e ON s.id = e.id),
l AS (SELECT DISTINCT 'movie' AS kind, id FROM local_movies UNION ALL SELECT DISTINCT 'series', id FROM local_series)
SELECT kind, 'api', CAST(id AS VARCHAR), reason FROM api WHERE reason IS NOT NULL
UNION ALL
SELECT kind, 'local', id, CASE WHEN EXISTS (SELECT 1 FROM api WHERE api.kind = l.kind AND api.imdb_id = l.id)
  THEN 'api_title_left_out' ELSE 'no_api_title' END
FROM l WHERE NOT EXISTS (SELECT 1 FROM api WHERE api.kind = l.kind AND api.imdb_id = l.id AND reason IS NULL)
"""

RECOVERED_IDS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (id) * FROM movie_details ORDER BY id, landed_at DESC),
e AS (SELECT DISTINCT ON (id) id, imdb_id FROM series_external_ids ORDER BY id, landed_at DESC),
s AS (SELECT DISTINCT ON (id) * FROM series_details ORDER BY id, landed_at DESC),
api AS (
  SELECT 'movie' AS kind, id, imdb_id, title, release_date AS day FROM m
  UNION ALL SELECT 'series', s.id, e.imdb_id, name, first_air_date FROM s LEFT JOIN e ON s.id = e.id),
gap AS (
  SELECT kind, id, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title, year(TRY_CAST(day AS DATE)) AS y
  FROM api WHERE coalesce(trim(imdb_id), '') = ''),
l AS (
  SELECT 'movie' AS kind, id, tituloPincipal AS title, anoLancamento AS y FROM local_movies
  UNION ALL SELECT 'series', id, tituloPincipal, anoLancamento FROM local_series),
pair AS (
  SELECT DISTINCT gap.kind, gap.id, l.id AS local_id FROM gap JOIN l ON gap.kind = l.kind AND gap.title <> ''
    AND gap.title = trim(regexp_replace(lower(l.title), '\s+', ' ', 'g')) AND gap.y = TRY_CAST(l.y AS DOUBLE)
  WHERE l.id NOT IN (SELECT imdb_id FROM m WHERE imdb_id IS NOT NULL UNION ALL SELECT imdb_id FROM e WHERE imdb_id IS NOT NULL)),
once AS (SELECT kind, local_id FROM pair GROUP BY ALL HAVING count(*) = 1)
SELECT gap.kind, gap.id, count(local_id),
  CASE WHEN count(local_id) = 1 AND (gap.kind, min(local_id)) IN (SELECT (kind, local_id) FROM once) THEN min(local_id) END
FROM gap LEFT JOIN pair ON gap.kind = pair.kind AND gap.id = pair.id GROUP BY gap.kind, gap.id
"""
