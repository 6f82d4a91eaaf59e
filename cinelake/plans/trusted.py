"""Trusted zone: cleaned, typed and merged versions of the raw inputs.

The CSV jobs keep values as text and only filter; the API jobs merge landed
documents so that each entity is represented by its most recently landed
record, which makes the result independent of landing order and of repeated
landings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import (
    UNKNOWN,
    above_floor_or_unknown,
    contains_any,
    join_items,
    join_names,
    year_of_text,
)
from cinelake.functions.missing import PLAIN_NUMBER
from cinelake.operators.dedup import best_per_key, latest_per_key
from cinelake.sources.tables import read_table

# Genre scope of the local CSV jobs: the text must contain one of these.
SCOPE_GENRE_TERMS = ["Fantasy", "Sci-Fi", UNKNOWN]


def clean_local_movies(raw: DataFrame, min_year_exclusive: int = 2000) -> DataFrame:
    """Films in scope from the local CSV: five text columns, distinct rows.

    In scope: the genre text holds Fantasy, Sci-Fi or ``\\N``, and the release
    year is ``\\N`` or a number above ``min_year_exclusive``.  The export's
    misspelled title header is corrected on the way out.
    """
    in_scope = contains_any(F.col("genero"), SCOPE_GENRE_TERMS) & above_floor_or_unknown(
        F.col("anoLancamento"), min_year_exclusive
    )
    return (
        raw.where(in_scope)
        .select(
            "id",
            F.col("tituloPincipal").alias("tituloPrincipal"),
            "tituloOriginal",
            "anoLancamento",
            "genero",
        )
        .distinct()
    )


def clean_local_series(
    raw: DataFrame,
    min_year_exclusive: int = 1983,
    min_rating_exclusive: float = 6.9,
    min_votes_exclusive: int = 9,
) -> DataFrame:
    """Series in scope from the local CSV: nine text columns, distinct rows.

    Genre as for films; the first year, rating and vote count must each be
    ``\\N`` or a number strictly above its floor.
    """
    in_scope = (
        contains_any(F.col("genero"), SCOPE_GENRE_TERMS)
        & above_floor_or_unknown(F.col("anoLancamento"), min_year_exclusive)
        & above_floor_or_unknown(F.col("notaMedia"), min_rating_exclusive)
        & above_floor_or_unknown(F.col("numeroVotos"), min_votes_exclusive)
    )
    return (
        raw.where(in_scope)
        .select(
            "id",
            F.col("tituloPincipal").alias("tituloPrincipal"),
            "tituloOriginal",
            "anoLancamento",
            "anoTermino",
            "tempoMinutos",
            "genero",
            "notaMedia",
            "numeroVotos",
        )
        .distinct()
    )


def merge_movie_documents(details: DataFrame) -> DataFrame:
    """One trusted row per film from its latest landed detail record."""
    latest = latest_per_key(
        details.select(
            "id", "imdb_id", "title", "original_title", "release_date", "genres", "budget", "revenue", "landed_at"
        ),
        ["id"],
    )
    return latest.select(
        F.col("id").alias("movie_id"),
        "imdb_id",
        F.col("title").alias("tituloPrincipal"),
        F.col("original_title").alias("tituloOriginal"),
        F.col("release_date").alias("dataLancamento"),
        year_of_text(F.col("release_date")).alias("anoLancamento"),
        join_names(F.col("genres")).alias("genero"),
        F.col("budget").alias("orcamento"),
        F.col("revenue").alias("receita"),
    )


def merge_series_documents(details: DataFrame, external_ids: DataFrame) -> DataFrame:
    """One trusted row per series: latest detail record joined to its latest external-id record.

    Series with no external-id record are dropped; arrays become comma text.
    """
    latest = latest_per_key(
        details.select(
            "id", "name", "original_name", "origin_country", "languages", "original_language", "genres",
            "first_air_date", "last_air_date", "episode_run_time", "number_of_episodes",
            "number_of_seasons", "popularity", "vote_average", "vote_count", "status", "landed_at",
        ),
        ["id"],
    )
    ids = latest_per_key(external_ids.select("id", "imdb_id", "landed_at"), ["id"]).select("id", "imdb_id")
    joined = latest.join(ids, "id", "inner")
    return joined.select(*series_fields(F.col("id"), F.col("imdb_id"), F.col))


def series_fields(serie_id: Column, imdb_id: Column, detail: Callable[[str], Column]) -> list[Column]:
    """The trusted series columns, where ``detail`` gives a field of the detail record; arrays become comma text."""
    return [
        serie_id.alias("serie_id"),
        imdb_id.alias("imdb_id"),
        detail("name").alias("tituloPrincipal"),
        detail("original_name").alias("tituloOriginal"),
        join_items(detail("origin_country")).alias("paisOriginal"),
        join_items(detail("languages")).alias("idiomas"),
        detail("original_language").alias("idiomaOriginal"),
        join_names(detail("genres")).alias("genero"),
        detail("first_air_date").alias("dataPrimeiraExibicao"),
        year_of_text(detail("first_air_date")).alias("anoPrimeiraExibicao"),
        detail("last_air_date").alias("dataUltimaExibicao"),
        year_of_text(detail("last_air_date")).alias("anoUltimaExibicao"),
        F.get(detail("episode_run_time"), 0).alias("minutosPorEpisodio"),
        detail("number_of_episodes").alias("numeroEpisodios"),
        detail("number_of_seasons").alias("numeroTemporadas"),
        detail("popularity").alias("popularidade"),
        detail("vote_average").alias("notaMedia"),
        detail("vote_count").alias("numeroVotos"),
        detail("status").alias("status"),
    ]


def genre_lookup(genre_documents: DataFrame) -> DataFrame:
    """(kind, id, name) per genre found in any landed genre document.

    When one kind and id carried different names over time, the name from the
    latest landing wins; equal landings of one document collapse.
    """
    items = genre_documents.select("kind", "landed_at", F.inline("genres")).where(F.col("id").isNotNull())
    latest = best_per_key(items, ["kind", "id"], [F.col("landed_at").desc(), F.col("name").asc_nulls_last()])
    return latest.select("kind", "id", "name")


def genre_lookup_of(genre_documents: DataFrame, kind: str) -> DataFrame:
    """The (id, name) lookup of one kind (``movie`` or ``tv``)."""
    return genre_lookup(genre_documents).where(F.col("kind") == kind).select("id", "name")


# Queries over a source folder -------------------------------------------------


def trusted_local_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local films in scope, as written to the trusted zone."""
    return clean_local_movies(read_table(spark, source_dir, "local_movies"))


def trusted_local_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local series in scope, as written to the trusted zone."""
    return clean_local_series(read_table(spark, source_dir, "local_series"))


def trusted_api_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed film documents merged into one row per film."""
    return merge_movie_documents(read_table(spark, source_dir, "movie_details"))


def trusted_api_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed series documents merged with their external ids, one row per series."""
    return merge_series_documents(
        read_table(spark, source_dir, "series_details"), read_table(spark, source_dir, "series_external_ids")
    )


def trusted_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film and series genre lookups from the landed genre documents."""
    return genre_lookup(read_table(spark, source_dir, "genre_lists"))


# Reference statements (DuckDB) over the input tables, used by the tests ------

_MISSING_OR_GENRE = """(coalesce(contains(genero, 'Fantasy'), false)
        OR coalesce(contains(genero, 'Sci-Fi'), false)
        OR coalesce(contains(genero, '\\N'), false))"""


def _floor_test(column: str, floor: str) -> str:
    return f"(coalesce({column} = '\\N', false) OR coalesce(regexp_matches(trim({column}), '{PLAIN_NUMBER}') AND TRY_CAST(trim({column}) AS DOUBLE) > {floor}, false))"


LOCAL_MOVIES_IN_SCOPE_SQL = f"""
SELECT DISTINCT id, tituloPincipal AS tituloPrincipal, tituloOriginal, anoLancamento, genero
FROM local_movies
WHERE {_MISSING_OR_GENRE} AND {_floor_test('anoLancamento', '2000')}
"""

LOCAL_SERIES_IN_SCOPE_SQL = f"""
SELECT DISTINCT id, tituloPincipal AS tituloPrincipal, tituloOriginal, anoLancamento, anoTermino,
       tempoMinutos, genero, notaMedia, numeroVotos
FROM local_series
WHERE {_MISSING_OR_GENRE} AND {_floor_test('anoLancamento', '1983')}
  AND {_floor_test('notaMedia', '6.9')} AND {_floor_test('numeroVotos', '9')}
"""

LATEST_MOVIE_RECORDS_SQL = """
SELECT * FROM movie_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
"""

MERGED_MOVIES_SQL = f"""
SELECT id AS movie_id, imdb_id, title AS tituloPrincipal, original_title AS tituloOriginal,
       release_date AS dataLancamento,
       CAST(year(try_strptime(release_date, '%Y-%m-%d')) AS INTEGER) AS anoLancamento,
       array_to_string(list_transform(genres, lambda g: g.name), ',') AS genero,
       budget AS orcamento, revenue AS receita
FROM ({LATEST_MOVIE_RECORDS_SQL})
"""

MERGED_SERIES_SQL = """
WITH d AS (
  SELECT * FROM series_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
), e AS (
  SELECT id, imdb_id FROM series_external_ids
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
)
SELECT d.id AS serie_id, e.imdb_id, d.name AS tituloPrincipal, d.original_name AS tituloOriginal,
       array_to_string(d.origin_country, ',') AS paisOriginal,
       array_to_string(d.languages, ',') AS idiomas,
       d.original_language AS idiomaOriginal,
       array_to_string(list_transform(d.genres, lambda g: g.name), ',') AS genero,
       d.first_air_date AS dataPrimeiraExibicao,
       CAST(year(try_strptime(d.first_air_date, '%Y-%m-%d')) AS INTEGER) AS anoPrimeiraExibicao,
       d.last_air_date AS dataUltimaExibicao,
       CAST(year(try_strptime(d.last_air_date, '%Y-%m-%d')) AS INTEGER) AS anoUltimaExibicao,
       d.episode_run_time[1] AS minutosPorEpisodio,
       d.number_of_episodes AS numeroEpisodios, d.number_of_seasons AS numeroTemporadas,
       d.popularity AS popularidade, d.vote_average AS notaMedia, d.vote_count AS numeroVotos, d.status
FROM d JOIN e ON d.id = e.id
"""

GENRE_LOOKUP_SQL = """
SELECT kind, g.id AS id, g.name AS name
FROM (SELECT kind, landed_at, unnest(genres) AS g FROM genre_lists)
WHERE g.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, g.id ORDER BY landed_at DESC, g.name) = 1
"""
