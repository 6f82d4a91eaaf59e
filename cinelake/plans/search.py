"""Catalog searches over landed listings, their enrichment, and early ranking questions.

The search presets stand in for the filters of a web catalog search: an
inclusive date range, a set of genre ids, optional rating and vote floors and
no adult titles.  Searching the landed records with Spark replaces a loop of
paged web requests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import date_literal, file_name, join_names, parse_date, text_number
from cinelake.operators.dedup import best_per_key, latest_per_key
from cinelake.operators.ranking import top_k, top_n_per_group
from cinelake.plans.trusted import LOCAL_SERIES_IN_SCOPE_SQL, clean_local_series, genre_lookup_of
from cinelake.sources.tables import read_table


@dataclass(frozen=True)
class SearchPreset:
    """Filters of one catalog search; every bound is inclusive."""

    first_date: str
    last_date: str
    genre_ids: tuple[int, ...]
    min_rating: float | None = None
    min_votes: int | None = None


# The later film preset: releases from 2001 through August 2024 in Fantasy or Science Fiction.
FILM_PRESET = SearchPreset("2001-01-01", "2024-08-31", (14, 878))
# The later series preset: first aired September 1984 through August 2024, Sci-Fi & Fantasy, rating 7+, 10+ votes.
SERIES_PRESET = SearchPreset("1984-09-01", "2024-08-31", (10765,), 7.0, 10)


def _in_window(date_text: Column, preset: SearchPreset) -> Column:
    parsed = parse_date(date_text)
    return F.coalesce(
        parsed.between(date_literal(preset.first_date), date_literal(preset.last_date)), F.lit(False)
    )


def _floors(preset: SearchPreset) -> Column:
    test = F.lit(True)
    if preset.min_rating is not None:
        test = test & F.coalesce(F.col("vote_average") >= preset.min_rating, F.lit(False))
    if preset.min_votes is not None:
        test = test & F.coalesce(F.col("vote_count") >= preset.min_votes, F.lit(False))
    return test


def latest_listing(listing: DataFrame) -> DataFrame:
    """The latest listing record per film; within one landing, the later page and position wins."""
    order = [F.col("landed_at").desc(), F.col("source_file").desc(), F.col("page").desc(), F.col("position").desc()]
    return best_per_key(listing, ["id"], order)


def search_films(listing: DataFrame, preset: SearchPreset = FILM_PRESET) -> DataFrame:
    """Films of the latest listing record per id that match ``preset``, adult titles excluded."""
    latest = latest_listing(listing)
    wanted = list(preset.genre_ids)
    has_genre = F.exists("genre_ids", lambda g: g.isin(wanted))
    kept = latest.where(
        _in_window(F.col("release_date"), preset)
        & F.coalesce(has_genre, F.lit(False))
        & _floors(preset)
        & (F.col("adult") == F.lit(False))
    )
    return kept.select("id", "title", "release_date", "vote_average", "vote_count")


def search_series(details: DataFrame, preset: SearchPreset = SERIES_PRESET) -> DataFrame:
    """Series of the latest detail record per id that match ``preset``."""
    latest = latest_per_key(details, ["id"])
    wanted = list(preset.genre_ids)
    has_genre = F.exists("genres", lambda g: g["id"].isin(wanted))
    kept = latest.where(
        _in_window(F.col("first_air_date"), preset) & F.coalesce(has_genre, F.lit(False)) & _floors(preset)
    )
    return kept.select("id", "name", "first_air_date", "vote_average", "vote_count")


def enrich_films(selected: DataFrame, details: DataFrame) -> DataFrame:
    """Attaches each selected film's latest detail record; misses and films without revenue drop."""
    latest = latest_per_key(details, ["id"])
    joined = selected.select("id").join(latest, "id", "inner").where(F.col("revenue") > 0)
    return joined.select(
        "id",
        "imdb_id",
        "title",
        "release_date",
        join_names(F.col("genres")).alias("genre_names"),
        "budget",
        "revenue",
    )


def ids_in_both(local_titles: DataFrame, details: DataFrame) -> DataFrame:
    """Title keys found both in the local export and among landed film documents."""
    local = local_titles.select(F.col("id").alias("id_imdb"))
    landed = details.select(F.col("imdb_id").alias("id_imdb"))
    usable = (F.col("id_imdb").isNotNull()) & (F.col("id_imdb") != "")
    return local.where(usable).intersect(landed.where(usable))


def listing_with_genres(listing: DataFrame, details: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Older film shape: latest listing per film, genre ids resolved to names in id order, imdb id attached.

    Unknown genre ids vanish, as do films with no known genre id and films
    without a detail record.
    """
    latest = latest_listing(listing)
    items = latest.select("id", F.posexplode("genre_ids").alias("pos", "genre_id"))
    named = items.join(
        movie_genres.select(F.col("id").alias("genre_id"), F.col("name")), "genre_id", "inner"
    )
    genre_text = named.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("__items")
    ).select("id", F.concat_ws(",", F.transform("__items", lambda x: x["name"])).alias("genero"))
    ids = latest_per_key(details.select("id", "imdb_id", "landed_at"), ["id"]).select("id", "imdb_id")
    films = latest.join(genre_text, "id", "inner").join(ids, "id", "inner")
    return films.select(
        F.col("id").alias("movie_id"), "imdb_id", "title", "original_title", "release_date",
        "vote_average", "vote_count", "popularity", "genero",
    )


def films_by_decade(listing: DataFrame, movie_genres: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most popular films per genre and release decade."""
    latest = latest_listing(listing)
    dated = latest.withColumn("__year", F.year(parse_date(F.col("release_date")))).where(
        F.col("__year").isNotNull()
    )
    items = dated.select(
        "id", "title", "popularity",
        (F.floor(F.col("__year") / 10) * 10).cast("int").alias("decada"),
        F.explode(F.array_distinct("genre_ids")).alias("genre_id"),
    )
    named = items.join(movie_genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genero")), "genre_id")
    top = top_n_per_group(
        named, ["genero", "decada"], [F.col("popularity").desc_nulls_last(), F.col("id").asc()], n
    )
    return top.select("genero", "decada", F.col("position").cast("int").alias("position"), "id", "title", "popularity")


def longest_running(local_series: DataFrame, n: int = 10) -> DataFrame:
    """Local series by years on air, then rating; each id once, first ``n`` ids."""
    typed = local_series.select(
        "id",
        "tituloPrincipal",
        text_number(F.col("anoLancamento"), "int").alias("anoLancamento"),
        text_number(F.col("anoTermino"), "int").alias("anoTermino"),
        text_number(F.col("notaMedia"), "double").alias("notaMedia"),
    ).where(F.col("anoLancamento").isNotNull() & F.col("anoTermino").isNotNull() & F.col("notaMedia").isNotNull())
    with_years = typed.withColumn("anos", F.col("anoTermino") - F.col("anoLancamento"))
    order = [
        F.col("anos").desc(), F.col("notaMedia").desc(), F.col("id").asc(),
        F.col("tituloPrincipal").asc_nulls_first(), F.col("anoLancamento").asc(),
    ]
    per_id = best_per_key(with_years, ["id"], order)
    return top_k(per_id, order, n).select(
        "position", "id", "tituloPrincipal", "anoLancamento", "anoTermino", "anos", "notaMedia"
    )


# Dataset of a landed file, decided by its file name only.  Fragments are
# tested in this order; the first match wins.
ROUTES: Sequence[tuple[str, str, str]] = (
    ("contains", "external_ids", "series_external_ids"),
    ("contains", "serie_genres", "series_genres"),
    ("contains", "movie_genres", "movie_genres"),
    ("startswith", "series_", "series"),
    ("startswith", "movie_list", "movie_listing"),
    ("startswith", "movies_", "movies"),
)


def dataset_of(name: Column) -> Column:
    """The dataset of a landed file, from the fragments of its file name."""
    dataset = F.lit("unrouted")
    for test, fragment, target in reversed(ROUTES):
        hit = name.contains(fragment) if test == "contains" else name.startswith(fragment)
        dataset = F.when(hit, F.lit(target)).otherwise(dataset)
    return dataset


def route_files(paths: DataFrame, column: str = "source_file") -> DataFrame:
    """Names the dataset of each distinct landed file."""
    return paths.select(column).distinct().select(F.col(column).alias("source_file"), dataset_of(file_name(F.col(column))).alias("dataset"))


LANDED_TABLES = ("movie_details", "movie_listing", "series_details", "series_external_ids", "genre_lists")


# Queries over a source folder -------------------------------------------------


def catalog_search_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_films(read_table(spark, source_dir, "movie_listing"))


def catalog_search_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_series(read_table(spark, source_dir, "series_details"))


def enrich_search_results(spark: SparkSession, source_dir: str) -> DataFrame:
    selected = search_films(read_table(spark, source_dir, "movie_listing"))
    return enrich_films(selected, read_table(spark, source_dir, "movie_details"))


def imdb_ids_in_both_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return ids_in_both(read_table(spark, source_dir, "local_movies"), read_table(spark, source_dir, "movie_details"))


def trusted_api_movie_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    genres = genre_lookup_of(read_table(spark, source_dir, "genre_lists"), "movie")
    return listing_with_genres(
        read_table(spark, source_dir, "movie_listing"), read_table(spark, source_dir, "movie_details"), genres
    )


def top_films_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    genres = genre_lookup_of(read_table(spark, source_dir, "genre_lists"), "movie")
    return films_by_decade(read_table(spark, source_dir, "movie_listing"), genres)


def longest_rated_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return longest_running(clean_local_series(read_table(spark, source_dir, "local_series")))


def route_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    files = None
    for table in LANDED_TABLES:
        part = read_table(spark, source_dir, table).select("source_file")
        files = part if files is None else files.unionByName(part)
    return route_files(files)



# Reference statements (DuckDB) over the input tables, used by the tests ------

LATEST_LISTING_SQL = """
SELECT * FROM movie_listing
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC, page DESC, position DESC) = 1
"""

FILM_SEARCH_SQL = f"""
SELECT id, title, release_date, vote_average, vote_count FROM ({LATEST_LISTING_SQL})
WHERE coalesce(CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2001-01-01' AND DATE '2024-08-31', false)
  AND coalesce(list_has_any(genre_ids, [14, 878]), false) AND adult = false
"""

SERIES_SEARCH_SQL = """
SELECT id, name, first_air_date, vote_average, vote_count
FROM (SELECT * FROM series_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)
WHERE coalesce(CAST(try_strptime(first_air_date, '%Y-%m-%d') AS DATE)
               BETWEEN DATE '1984-09-01' AND DATE '2024-08-31', false)
  AND coalesce(list_has_any(list_transform(genres, lambda g: g.id), [10765]), false)
  AND coalesce(vote_average >= 7, false) AND coalesce(vote_count >= 10, false)
"""

ENRICHED_FILMS_SQL = f"""
SELECT d.id, d.imdb_id, d.title, d.release_date,
       array_to_string(list_transform(d.genres, lambda g: g.name), ',') AS genre_names, d.budget, d.revenue
FROM ({FILM_SEARCH_SQL}) s
JOIN (SELECT * FROM movie_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1) d
  ON s.id = d.id
WHERE d.revenue > 0
"""

IDS_IN_BOTH_SQL = """
SELECT DISTINCT id AS id_imdb FROM local_movies
WHERE id <> '' AND id IN (SELECT imdb_id FROM movie_details WHERE imdb_id IS NOT NULL AND imdb_id <> '')
"""

_MOVIE_GENRES_SQL = """
SELECT g.id AS id, g.name AS name
FROM (SELECT kind, landed_at, unnest(genres) AS g FROM genre_lists)
WHERE kind = 'movie' AND g.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY g.id ORDER BY landed_at DESC, g.name) = 1
"""

LISTING_WITH_GENRES_SQL = f"""
WITH l AS ({LATEST_LISTING_SQL}),
items AS (SELECT id, unnest(genre_ids) AS genre_id, generate_subscripts(genre_ids, 1) AS pos FROM l),
named AS (
  SELECT i.id, string_agg(g.name, ',' ORDER BY i.pos) AS genero
  FROM items i JOIN ({_MOVIE_GENRES_SQL}) g ON i.genre_id = g.id GROUP BY i.id
),
d AS (SELECT id, imdb_id FROM movie_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1)
SELECT l.id AS movie_id, d.imdb_id, l.title, l.original_title, l.release_date, l.vote_average, l.vote_count,
       l.popularity, n.genero
FROM l JOIN named n ON l.id = n.id JOIN d ON l.id = d.id
"""

FILMS_BY_DECADE_SQL = f"""
WITH l AS (
  SELECT *, CAST(floor(year(try_strptime(release_date, '%Y-%m-%d')) / 10) * 10 AS INTEGER) AS decada
  FROM ({LATEST_LISTING_SQL})
), items AS (
  SELECT id, title, popularity, decada, unnest(list_distinct(genre_ids)) AS genre_id FROM l WHERE decada IS NOT NULL
), named AS (
  SELECT i.*, g.name AS genero FROM items i JOIN ({_MOVIE_GENRES_SQL}) g ON i.genre_id = g.id
)
SELECT genero, decada,
       CAST(row_number() OVER (PARTITION BY genero, decada ORDER BY popularity DESC NULLS LAST, id) AS INTEGER)
       AS position, id, title, popularity
FROM named QUALIFY position <= 10
"""

LONGEST_RUNNING_SQL = f"""
WITH s AS (
  SELECT id, tituloPrincipal, TRY_CAST(trim(anoLancamento) AS INTEGER) AS anoLancamento,
         TRY_CAST(trim(anoTermino) AS INTEGER) AS anoTermino, TRY_CAST(trim(notaMedia) AS DOUBLE) AS notaMedia
  FROM ({LOCAL_SERIES_IN_SCOPE_SQL})
), y AS (
  SELECT *, anoTermino - anoLancamento AS anos FROM s
  WHERE anoLancamento IS NOT NULL AND anoTermino IS NOT NULL AND notaMedia IS NOT NULL
), per_id AS (
  SELECT * FROM y
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY anos DESC, notaMedia DESC, tituloPrincipal NULLS FIRST,
                                                      anoLancamento) = 1
)
SELECT CAST(row_number() OVER (ORDER BY anos DESC, notaMedia DESC, id) AS INTEGER) AS position,
       id, tituloPrincipal, anoLancamento, anoTermino, anos, notaMedia
FROM per_id ORDER BY anos DESC, notaMedia DESC, id LIMIT 10
"""

ROUTED_FILES_SQL = """
WITH f AS (
  SELECT DISTINCT source_file FROM (
    SELECT source_file FROM movie_details UNION ALL SELECT source_file FROM movie_listing
    UNION ALL SELECT source_file FROM series_details UNION ALL SELECT source_file FROM series_external_ids
    UNION ALL SELECT source_file FROM genre_lists)
)
SELECT source_file,
       CASE WHEN contains(n, 'external_ids') THEN 'series_external_ids'
            WHEN contains(n, 'serie_genres') THEN 'series_genres'
            WHEN contains(n, 'movie_genres') THEN 'movie_genres'
            WHEN starts_with(n, 'series_') THEN 'series'
            WHEN starts_with(n, 'movie_list') THEN 'movie_listing'
            WHEN starts_with(n, 'movies_') THEN 'movies'
            ELSE 'unrouted' END AS dataset
FROM (SELECT source_file, regexp_extract(source_file, '[^/]*$') AS n FROM f)
"""
