"""The four analysis views, kept in the catalog over the published stars.

They are SQL text over the stars' catalog tables, so every session can open
them, and they follow the tables: once a star is published again, the same
views show its new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.quality import union_all
from cinelake.plans import stars
from cinelake.plans.lake_jobs import DEFAULT_DATABASE, DEFAULT_RUN_DATE, publish_star, source_lake_root
from cinelake.sources.catalog import define_views, switch_versions

#: Genres among the 100 most profitable Fantasy films since 2001.
TOP_GENRES_VIEW = """
WITH filmes AS (
  SELECT DISTINCT id_filme, id_genero, genero, data_lancamento, lucro
  FROM {db}.fato_lucro_filmes JOIN {db}.dim_generos_filmes USING (id_genero)
  WHERE data_lancamento >= DATE '2001-01-01'
), escolhidos AS (
  SELECT id_filme FROM filmes WHERE genero = 'Fantasy' ORDER BY lucro DESC NULLS LAST, id_filme LIMIT 100
)
SELECT genero, count(*) AS quantidade FROM filmes LEFT SEMI JOIN escolhidos USING (id_filme) GROUP BY genero
"""

_QUALIFYING = """
  FROM {db}.fato_formato_series JOIN {db}.dim_generos_series USING (id_genero) JOIN {db}.dim_series USING (id_serie)
       JOIN {db}.dim_duracao USING (id_duracao) JOIN {db}.dim_idiomas USING (id_idioma)
  WHERE genero = 'Sci-Fi & Fantasy' AND nota_media >= 7 AND numero_votos >= 10 AND ano_lancamento >= 1984
"""

_YEARS_ON_AIR = """
  CAST(year(data_ultima_exibicao) - year(data_primeira_exibicao) - CASE WHEN
    month(data_ultima_exibicao) * 100 + day(data_ultima_exibicao) < month(data_primeira_exibicao) * 100 + day(data_primeira_exibicao)
    THEN 1 ELSE 0 END AS BIGINT) AS duracao_anos
"""

_PER_SEASON = "CAST(numero_episodios DIV nullif(numero_temporadas, 0) AS INT) AS media_episodios_por_temporada"

#: The 100 most popular qualifying rows of series, country and original language.
POPULAR_SERIES_VIEW = f"""
WITH linhas AS (
  SELECT DISTINCT id_serie, titulo_principal, genero, popularidade, nota_media, numero_votos, pais_original,
         idioma_original, data_primeira_exibicao, data_ultima_exibicao, status {_QUALIFYING}
), primeiras AS (
  SELECT * FROM linhas
  ORDER BY popularidade DESC NULLS LAST, id_serie, pais_original, idioma_original, titulo_principal, genero, nota_media,
           numero_votos, data_primeira_exibicao, data_ultima_exibicao, status LIMIT 100
)
SELECT row_number() OVER (
         ORDER BY popularidade DESC NULLS LAST, id_serie, pais_original, idioma_original, titulo_principal, genero,
         nota_media, numero_votos, data_primeira_exibicao, data_ultima_exibicao, status) AS position, *
FROM primeiras
"""

#: The series among the 100 most popular qualifying rows, by years on air.
LONG_RUNNING_VIEW = f"""
WITH linhas AS (
  SELECT DISTINCT id_serie, titulo_principal, {_YEARS_ON_AIR}, numero_temporadas, {_PER_SEASON}, genero, popularidade,
         nota_media, data_primeira_exibicao, data_ultima_exibicao, status {_QUALIFYING}
), primeiras AS (
  SELECT * FROM linhas
  ORDER BY popularidade DESC NULLS LAST, id_serie, titulo_principal, duracao_anos, numero_temporadas,
           media_episodios_por_temporada, genero, nota_media, data_primeira_exibicao, data_ultima_exibicao, status LIMIT 100
), series AS (
  SELECT DISTINCT titulo_principal, duracao_anos, numero_temporadas, media_episodios_por_temporada,
         data_primeira_exibicao, data_ultima_exibicao, popularidade, nota_media FROM primeiras
)
SELECT row_number() OVER (
         ORDER BY duracao_anos DESC NULLS LAST, popularidade DESC NULLS LAST, titulo_principal, numero_temporadas,
         media_episodios_por_temporada, data_primeira_exibicao, data_ultima_exibicao, nota_media) AS position, *
FROM series
"""

#: Spoken languages among the 500 most popular qualifying rows of series, country and language.
POPULAR_LANGUAGES_VIEW = f"""
WITH linhas AS (
  SELECT DISTINCT id_serie, titulo_principal, {_YEARS_ON_AIR}, numero_temporadas, {_PER_SEASON}, pais_original,
         idioma_original, idioma, genero, popularidade, nota_media, data_primeira_exibicao, data_ultima_exibicao, status
  {_QUALIFYING}
), primeiras AS (
  SELECT * FROM linhas
  ORDER BY popularidade DESC NULLS LAST, id_serie, pais_original, idioma_original, idioma, titulo_principal, duracao_anos,
           numero_temporadas, media_episodios_por_temporada, genero, nota_media, data_primeira_exibicao,
           data_ultima_exibicao, status LIMIT 500
)
SELECT idioma, count(*) AS quantidade FROM primeiras WHERE idioma IS NOT NULL GROUP BY idioma
"""

#: View name -> (its query, the column that names a row, the column that measures it).
VIEWS = {
    "view_top_generos": (TOP_GENRES_VIEW, "genero", "quantidade"),
    "view_series_populares": (POPULAR_SERIES_VIEW, "titulo_principal", "popularidade"),
    "view_longa_duracao": (LONG_RUNNING_VIEW, "titulo_principal", "duracao_anos"),
    "view_idiomas_populares": (POPULAR_LANGUAGES_VIEW, "idioma", "quantidade"),
}


def define_analysis_views(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Defines all four views over the stars published in ``database``; defining them again changes nothing."""
    define_views(spark, database, {name: query.format(db=f"`{database}`") for name, (query, _, _) in VIEWS.items()})


def read_analysis_views(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """All rows of the four views as ``view_name``, ``nome`` and ``valor``."""
    return union_all([
        spark.table(f"`{database}`.{name}").select(
            F.lit(name).alias("view_name"), F.col(label).alias("nome"), F.col(measure).cast("bigint").alias("valor")
        )
        for name, (_, label, measure) in VIEWS.items()
    ])


# Queries over a source folder -------------------------------------------------


def analysis_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes both stars and the views over them, and reads the views from a new session."""
    root = f"{source_lake_root(spark, source_dir)}/jobs/views"
    versions = {}
    for star in (stars.movie_star_of(spark, source_dir, materialized=True), stars.series_star_of(spark, source_dir)):
        versions.update(publish_star(star, root, DEFAULT_RUN_DATE))
    switch_versions(spark, DEFAULT_DATABASE, "stars", versions)
    define_analysis_views(spark)
    return read_analysis_views(spark.newSession())


def top_co_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: genre counts among the 100 most profitable Fantasy films since 2001, from the view in the catalog.

    The film star is published in a database of its own, which needs no series.
    """
    star = stars.movie_star_of(spark, source_dir, materialized=True)
    root = f"{source_lake_root(spark, source_dir)}/jobs/top-genres"
    switch_versions(spark, "lake_films", "film_star", publish_star(star, root, DEFAULT_RUN_DATE))
    define_views(spark, "lake_films", {"view_top_generos": TOP_GENRES_VIEW.format(db="lake_films")})
    return spark.table("lake_films.view_top_generos")
