"""Refined wide tables: API and local sources reconciled, multi-valued fields exploded.

The API source is primary: each field takes the API value when it is not null
and falls back to the local CSV otherwise.  Rows are kept only when they carry
API measures, so titles known only locally never reach a star.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import parse_date, split_trimmed
from cinelake.operators.aggregate import profile_missing
from cinelake.operators.joins import full_outer
from cinelake.plans import trusted
from cinelake.sources.tables import read_table


def _a(name: str):
    return F.col(f"a.{name}")


def _l(name: str):
    return F.col(f"l.{name}")


def reconcile_movies(api: DataFrame, local: DataFrame) -> DataFrame:
    """One row per joined (API film, local variant) pair with revenue above zero, genres unsplit."""
    joined = full_outer(api, local, "imdb_id", "id").where(_a("receita") > 0)
    return joined.select(
        F.coalesce(_a("imdb_id"), _l("id")).alias("id_imdb"),
        _a("movie_id").alias("id_movie"),
        F.coalesce(_a("tituloPrincipal"), _l("tituloPrincipal")).alias("titulo_principal"),
        F.coalesce(_a("tituloOriginal"), _l("tituloOriginal")).alias("titulo_original"),
        parse_date(_a("dataLancamento")).alias("data_lancamento"),
        F.coalesce(_a("anoLancamento"), _l("anoLancamento").try_cast("int")).try_cast("smallint").alias("ano_lancamento"),
        F.coalesce(_a("genero"), _l("genero")).alias("generos"),
        _a("orcamento").alias("orcamento"),
        _a("receita").alias("receita"),
    )


def merge_genre_texts(reconciled: DataFrame) -> DataFrame:
    """Makes rows that differ only in their genre text one row, with the genres of all of them.

    This removes repeated titles while each is still one row.  Splitting the
    texts first would shuffle a row for every combination of their items.
    """
    others = [c for c in reconciled.columns if c != "generos"]
    texts = F.array_join(F.collect_set("generos"), ",")
    return reconciled.where(F.col("generos").isNotNull()).groupBy(*others).agg(texts.alias("generos"))


def _items(column: str):
    return F.explode(F.array_distinct(split_trimmed(F.col(column))))


def explode_genres(reconciled: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per distinct genre item with the id of the genre of exactly that name, null if none."""
    items = reconciled.withColumn("genero", _items("generos")).drop("generos")
    lookup = genres.select(F.col("id").alias("id_genero"), F.col("name").alias("genero"))
    return items.join(lookup, "genero", "left")


def build_movies_wide(api: DataFrame, local: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """The wide film table: one distinct row per film and genre item."""
    wide = explode_genres(merge_genre_texts(reconcile_movies(api, local)), movie_genres)
    return wide.select(
        "id_imdb", "id_movie", "titulo_principal", "titulo_original", "data_lancamento",
        "ano_lancamento", "id_genero", "genero", "orcamento", "receita",
    )


def reconcile_series(api: DataFrame, local: DataFrame) -> DataFrame:
    """One row per joined (API series, local variant) pair with genres and popularity known.

    Languages fall back to the original language when the language list is
    blank; local numbers are read leniently, so ``\\N`` and text become null.
    """
    joined = full_outer(api, local, "imdb_id", "id")
    generos = F.coalesce(_a("genero"), _l("genero"))
    idiomas = F.when(F.coalesce(F.trim(_a("idiomas")), F.lit("")) == "", _a("idiomaOriginal")).otherwise(
        _a("idiomas")
    )
    kept = joined.where(generos.isNotNull() & _a("popularidade").isNotNull())
    return kept.select(
        F.coalesce(_a("imdb_id"), _l("id")).alias("id_imdb"),
        _a("serie_id").alias("id_serie"),
        F.coalesce(_a("tituloPrincipal"), _l("tituloPrincipal")).alias("titulo_principal"),
        F.coalesce(_a("tituloOriginal"), _l("tituloOriginal")).alias("titulo_original"),
        _a("paisOriginal").alias("pais_original"),
        idiomas.alias("idiomas"),
        _a("idiomaOriginal").alias("idioma_original"),
        parse_date(_a("dataPrimeiraExibicao")).alias("data_primeira_exibicao"),
        parse_date(_a("dataUltimaExibicao")).alias("data_ultima_exibicao"),
        F.coalesce(_a("anoPrimeiraExibicao"), _l("anoLancamento").try_cast("int"))
        .try_cast("smallint").alias("ano_lancamento"),
        F.coalesce(_a("anoUltimaExibicao"), _l("anoTermino").try_cast("int"))
        .try_cast("smallint").alias("ano_termino"),
        generos.alias("generos"),
        F.coalesce(_a("minutosPorEpisodio"), _l("tempoMinutos").try_cast("bigint"))
        .try_cast("smallint").alias("tempo_minutos"),
        _a("numeroEpisodios").try_cast("smallint").alias("numero_episodios"),
        _a("numeroTemporadas").try_cast("smallint").alias("numero_temporadas"),
        _a("popularidade").try_cast("int").alias("popularidade"),
        F.coalesce(_a("notaMedia"), _l("notaMedia").try_cast("double")).alias("nota_media"),
        F.coalesce(_a("numeroVotos"), _l("numeroVotos").try_cast("bigint")).try_cast("int").alias("numero_votos"),
        _a("status").alias("status"),
    )


def build_series_wide(api: DataFrame, local: DataFrame, tv_genres: DataFrame) -> DataFrame:
    """The wide series table: one distinct row per series and country, language, original language and genre.

    ``api`` holds one row per series, as the trusted table does.
    """
    titles = merge_genre_texts(reconcile_series(api, local))
    items = (
        titles.withColumn("pais_original", _items("pais_original"))
        .withColumn("idioma", _items("idiomas"))
        .withColumn("idioma_original", _items("idioma_original"))
    )
    wide = explode_genres(items, tv_genres)
    return wide.select(
        "id_imdb", "id_serie", "titulo_principal", "titulo_original", "data_primeira_exibicao",
        "data_ultima_exibicao", "ano_lancamento", "ano_termino", "numero_episodios", "numero_temporadas",
        "popularidade", "nota_media", "numero_votos", "status", "pais_original", "idioma",
        "idioma_original", "genero", "id_genero", "tempo_minutos",
    )


MOVIE_AUDIT_COLUMNS = [
    ("id_imdb", "id_imdb_nulo"),
    ("id_movie", "id_movie_nulo"),
    ("titulo_principal", "titulo_principal_nulo"),
    ("titulo_original", "titulo_original_nulo"),
    ("data_lancamento", "data_lancamento_nulo"),
    ("ano_lancamento", "ano_lancamento_nulo"),
    ("generos", "genero_nulo"),
    ("orcamento", "orcamento_nulo"),
    ("receita", "receita_nulo"),
]

SERIES_AUDIT_COLUMNS = [
    (c, f"{c}_nulos")
    for c in [
        "id_imdb", "id_serie", "titulo_principal", "titulo_original", "pais_original", "idiomas",
        "idioma_original", "data_primeira_exibicao", "data_ultima_exibicao", "ano_lancamento",
        "ano_termino", "generos", "tempo_minutos", "numero_episodios", "numero_temporadas",
        "popularidade", "nota_media", "numero_votos", "status",
    ]
]


def audit_reconciled_movies(reconciled: DataFrame) -> DataFrame:
    """Missing-value counts of the reconciled films, duplicates kept."""
    return profile_missing(reconciled, MOVIE_AUDIT_COLUMNS)


def audit_reconciled_series(reconciled: DataFrame) -> DataFrame:
    """Missing-value counts of the reconciled series with a usable genre text."""
    usable = reconciled.where(
        F.col("generos").isNotNull() & (F.col("generos") != "") & (F.col("generos") != "\\N")
    )
    return profile_missing(usable, SERIES_AUDIT_COLUMNS)


# Queries over a source folder -------------------------------------------------


def _movie_inputs(spark: SparkSession, source_dir: str):
    api = trusted.trusted_api_movies(spark, source_dir)
    local = trusted.trusted_local_movies(spark, source_dir)
    genres = trusted.genre_lookup_of(read_table(spark, source_dir, "genre_lists"), "movie")
    return api, local, genres


def _series_inputs(spark: SparkSession, source_dir: str):
    api = trusted.trusted_api_series(spark, source_dir)
    local = trusted.trusted_local_series(spark, source_dir)
    genres = trusted.genre_lookup_of(read_table(spark, source_dir, "genre_lists"), "tv")
    return api, local, genres


def movies_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled films, one row per film and genre, genre id attached."""
    return build_movies_wide(*_movie_inputs(spark, source_dir))


def series_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciled series, one row per series and country, language and genre combination."""
    return build_series_wide(*_series_inputs(spark, source_dir))


def audit_movies_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the reconciled films before genres are split."""
    api, local, _ = _movie_inputs(spark, source_dir)
    return audit_reconciled_movies(reconcile_movies(api, local))


def audit_series_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the reconciled series before exploding."""
    api, local, _ = _series_inputs(spark, source_dir)
    return audit_reconciled_series(reconcile_series(api, local))


# Reference statements (DuckDB) over the input tables, used by the tests ------

RECONCILED_MOVIES_SQL = f"""
SELECT coalesce(a.imdb_id, l.id) AS id_imdb, a.movie_id AS id_movie,
       coalesce(a.tituloPrincipal, l.tituloPrincipal) AS titulo_principal,
       coalesce(a.tituloOriginal, l.tituloOriginal) AS titulo_original,
       CAST(try_strptime(a.dataLancamento, '%Y-%m-%d') AS DATE) AS data_lancamento,
       CAST(coalesce(a.anoLancamento, TRY_CAST(l.anoLancamento AS INTEGER)) AS SMALLINT) AS ano_lancamento,
       coalesce(a.genero, l.genero) AS generos, a.orcamento, a.receita
FROM ({trusted.MERGED_MOVIES_SQL}) a
FULL OUTER JOIN ({trusted.LOCAL_MOVIES_IN_SCOPE_SQL}) l ON a.imdb_id = l.id
WHERE a.receita > 0
"""

MOVIES_WIDE_SQL = f"""
WITH items AS (
  SELECT * EXCLUDE (generos), trim(unnest(string_split(generos, ','))) AS genero
  FROM ({RECONCILED_MOVIES_SQL})
), g AS (SELECT id, name FROM ({trusted.GENRE_LOOKUP_SQL}) WHERE kind = 'movie')
SELECT DISTINCT id_imdb, id_movie, titulo_principal, titulo_original, data_lancamento, ano_lancamento,
       g.id AS id_genero, genero, orcamento, receita
FROM items LEFT JOIN g ON g.name = items.genero
"""

RECONCILED_SERIES_SQL = f"""
SELECT coalesce(a.imdb_id, l.id) AS id_imdb, a.serie_id AS id_serie,
       coalesce(a.tituloPrincipal, l.tituloPrincipal) AS titulo_principal,
       coalesce(a.tituloOriginal, l.tituloOriginal) AS titulo_original,
       a.paisOriginal AS pais_original,
       CASE WHEN coalesce(trim(a.idiomas), '') = '' THEN a.idiomaOriginal ELSE a.idiomas END AS idiomas,
       a.idiomaOriginal AS idioma_original,
       CAST(try_strptime(a.dataPrimeiraExibicao, '%Y-%m-%d') AS DATE) AS data_primeira_exibicao,
       CAST(try_strptime(a.dataUltimaExibicao, '%Y-%m-%d') AS DATE) AS data_ultima_exibicao,
       CAST(coalesce(a.anoPrimeiraExibicao, TRY_CAST(l.anoLancamento AS INTEGER)) AS SMALLINT) AS ano_lancamento,
       CAST(coalesce(a.anoUltimaExibicao, TRY_CAST(l.anoTermino AS INTEGER)) AS SMALLINT) AS ano_termino,
       coalesce(a.genero, l.genero) AS generos,
       CAST(coalesce(a.minutosPorEpisodio, TRY_CAST(l.tempoMinutos AS BIGINT)) AS SMALLINT) AS tempo_minutos,
       CAST(a.numeroEpisodios AS SMALLINT) AS numero_episodios,
       CAST(a.numeroTemporadas AS SMALLINT) AS numero_temporadas,
       CAST(trunc(a.popularidade) AS INTEGER) AS popularidade,
       coalesce(a.notaMedia, TRY_CAST(l.notaMedia AS DOUBLE)) AS nota_media,
       CAST(coalesce(a.numeroVotos, TRY_CAST(l.numeroVotos AS BIGINT)) AS INTEGER) AS numero_votos,
       a.status
FROM ({trusted.MERGED_SERIES_SQL}) a
FULL OUTER JOIN ({trusted.LOCAL_SERIES_IN_SCOPE_SQL}) l ON a.imdb_id = l.id
WHERE coalesce(a.genero, l.genero) IS NOT NULL AND a.popularidade IS NOT NULL
"""

SERIES_WIDE_SQL = f"""
WITH r AS ({RECONCILED_SERIES_SQL}),
c AS (SELECT * EXCLUDE (pais_original), trim(unnest(string_split(pais_original, ','))) AS pais_original FROM r),
i AS (SELECT *, trim(unnest(string_split(idiomas, ','))) AS idioma FROM c),
o AS (SELECT * EXCLUDE (idioma_original), trim(unnest(string_split(idioma_original, ','))) AS idioma_original FROM i),
items AS (SELECT *, trim(unnest(string_split(generos, ','))) AS genero FROM o),
g AS (SELECT id, name FROM ({trusted.GENRE_LOOKUP_SQL}) WHERE kind = 'tv')
SELECT DISTINCT id_imdb, id_serie, titulo_principal, titulo_original, data_primeira_exibicao,
       data_ultima_exibicao, ano_lancamento, ano_termino, numero_episodios, numero_temporadas,
       popularidade, nota_media, numero_votos, status, pais_original, idioma, idioma_original,
       genero, g.id AS id_genero, tempo_minutos
FROM items LEFT JOIN g ON g.name = items.genero
"""


def _missing_count(column: str, out: str, text: bool) -> str:
    test = f"{column} IS NULL OR {column} = '' OR {column} = '\\N'" if text else f"{column} IS NULL"
    return f"count(*) FILTER (WHERE {test}) AS {out}"


_MOVIE_TEXT = {"id_imdb", "titulo_principal", "titulo_original", "generos"}
_SERIES_TEXT = {"id_imdb", "titulo_principal", "titulo_original", "pais_original", "idiomas", "idioma_original",
                "generos", "status"}

MOVIE_MISSING_PROFILE_SQL = (
    "SELECT count(*) AS total_records, "
    + ", ".join(_missing_count(c, o, c in _MOVIE_TEXT) for c, o in MOVIE_AUDIT_COLUMNS)
    + f" FROM ({RECONCILED_MOVIES_SQL})"
)

SERIES_MISSING_PROFILE_SQL = (
    "SELECT count(*) AS total_records, "
    + ", ".join(_missing_count(c, o, c in _SERIES_TEXT) for c, o in SERIES_AUDIT_COLUMNS)
    + f" FROM ({RECONCILED_SERIES_SQL}) WHERE generos IS NOT NULL AND generos <> '' AND generos <> '\\N'"
)
