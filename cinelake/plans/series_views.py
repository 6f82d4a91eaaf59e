"""Series analyses over the series format star: ranked views and dashboard facets.

A series qualifies for the ranked views with genre ``Sci-Fi & Fantasy``,
rating at least 7, at least 10 votes and a first year of at least 1984; every
threshold is a parameter.  The series dimension holds one row per series and
country, so the coded views limit rows, while the facet measures count
distinct series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import whole_years_between
from cinelake.operators.dedup import best_per_key
from cinelake.operators.lineage import stage
from cinelake.operators.ranking import top_k
from cinelake.plans import stars as stars_module
from cinelake.plans.stars import Star, series_star_of


@dataclass(frozen=True)
class Qualifying:
    """The thresholds that make a series row qualify for the ranked views."""

    genre: str = "Sci-Fi & Fantasy"
    min_rating: float = 7.0
    min_votes: int = 10
    min_first_year: int = 1984

    def test(self) -> Column:
        return (
            (F.col("genero") == self.genre)
            & (F.col("nota_media") >= self.min_rating)
            & (F.col("numero_votos") >= self.min_votes)
            & (F.col("ano_lancamento") >= self.min_first_year)
        )


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero; null when the divisor is 0 or null."""
    return F.when(b != 0, (a.cast("int") / b.cast("int")).cast("int"))


def qualifying_rows(star: Star, rule: Qualifying, with_duration: bool = False, with_language: bool = False) -> DataFrame:
    """Fact rows that qualify, with genre and series attributes joined on."""
    fact = star.fact.join(star["dim_generos_series"], "id_genero").where(rule.test())
    if with_duration:
        fact = fact.join(star["dim_duracao"], "id_duracao")
    if with_language:
        fact = fact.join(star["dim_idiomas"], "id_idioma")
    return fact.join(star["dim_series"], "id_serie")


def _asc_nulls_first(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def popular(star: Star, k: int = 100, rule: Qualifying = Qualifying()) -> DataFrame:
    """The ``k`` most popular distinct qualifying rows of series, country and original language."""
    cols = [
        "id_serie", "titulo_principal", "genero", "popularidade", "nota_media", "numero_votos",
        "pais_original", "idioma_original", "data_primeira_exibicao", "data_ultima_exibicao", "status",
    ]
    rows = qualifying_rows(star, rule).select(*cols).distinct()
    tie_break = ["id_serie", "pais_original", "idioma_original"]
    rest = [c for c in cols if c not in tie_break and c != "popularidade"]
    order = [F.col("popularidade").desc_nulls_last(), *_asc_nulls_first(tie_break + rest)]
    return top_k(rows, order, k).select("position", *cols)


def _duration_columns() -> list[Column]:
    return [
        whole_years_between(F.col("data_primeira_exibicao"), F.col("data_ultima_exibicao")).alias("duracao_anos"),
        _int_div(F.col("numero_episodios"), F.col("numero_temporadas")).alias("media"),
    ]


def long_running(star: Star, k: int = 100, rule: Qualifying = Qualifying()) -> DataFrame:
    """Among the ``k`` most popular qualifying rows, the series ordered by years on air."""
    base = qualifying_rows(star, rule, with_duration=True).select("*", *_duration_columns())
    cols = [
        "id_serie", "titulo_principal", "duracao_anos", "numero_temporadas", "media", "genero",
        "popularidade", "nota_media", "data_primeira_exibicao", "data_ultima_exibicao", "status",
    ]
    rows = base.select(*cols).distinct()
    rest = [c for c in cols if c not in ("popularidade", "id_serie")]
    top = top_k(rows, [F.col("popularidade").desc_nulls_last(), F.col("id_serie").asc(), *_asc_nulls_first(rest)], k)
    out_cols = [
        "titulo_principal", "duracao_anos", "numero_temporadas", F.col("media").alias("media_episodios_por_temporada"),
        "data_primeira_exibicao", "data_ultima_exibicao", "popularidade", "nota_media",
    ]
    listed = top.select(*out_cols).distinct()
    order = [
        F.col("duracao_anos").desc_nulls_last(),
        F.col("popularidade").desc_nulls_last(),
        F.col("titulo_principal").asc_nulls_first(),
        *_asc_nulls_first(
            ["numero_temporadas", "media_episodios_por_temporada", "data_primeira_exibicao",
             "data_ultima_exibicao", "nota_media"]
        ),
    ]
    return top_k(listed, order, k)


def languages_of_popular(star: Star, k: int = 500, rule: Qualifying = Qualifying()) -> DataFrame:
    """Language counts among the ``k`` most popular qualifying series, country and language rows."""
    base = qualifying_rows(star, rule, with_duration=True, with_language=True).select("*", *_duration_columns())
    cols = [
        "id_serie", "titulo_principal", "duracao_anos", "numero_temporadas", "media", "pais_original",
        "idioma_original", "idioma", "genero", "popularidade", "nota_media", "data_primeira_exibicao",
        "data_ultima_exibicao", "status",
    ]
    rows = base.select(*cols).distinct()
    tie_break = ["id_serie", "pais_original", "idioma_original", "idioma"]
    rest = [c for c in cols if c not in tie_break and c != "popularidade"]
    top = top_k(rows, [F.col("popularidade").desc_nulls_last(), *_asc_nulls_first(tie_break + rest)], k)
    return top.where(F.col("idioma").isNotNull()).groupBy("idioma").agg(F.count(F.lit(1)).alias("quantidade"))


FACET_ATTRIBUTES = [
    "idioma_original", "pais_original", "numero_temporadas", "tempo_minutos",
    "media_episodios_por_temporada", "genero",
]


def series_attributes(star: Star) -> DataFrame:
    """Distinct (id_serie, attribute, value) rows of the six format attributes, values as text."""
    fact = star.fact
    from_series = star["dim_series"].select(
        "id_serie",
        F.stack(F.lit(2), F.lit("idioma_original"), F.col("idioma_original"), F.lit("pais_original"), F.col("pais_original")),
    ).toDF("id_serie", "attribute", "value")
    durations = fact.select("id_serie", "id_duracao").distinct().join(star["dim_duracao"], "id_duracao")
    from_durations = durations.select(
        "id_serie",
        F.stack(
            F.lit(3),
            F.lit("numero_temporadas"), F.col("numero_temporadas").cast("string"),
            F.lit("tempo_minutos"), F.col("tempo_minutos").cast("string"),
            F.lit("media_episodios_por_temporada"),
            _int_div(F.col("numero_episodios"), F.col("numero_temporadas")).cast("string"),
        ),
    ).toDF("id_serie", "attribute", "value")
    genres = fact.select("id_serie", "id_genero").distinct().join(star["dim_generos_series"], "id_genero")
    from_genres = genres.select("id_serie", F.lit("genero").alias("attribute"), F.col("genero").alias("value"))
    return from_series.unionByName(from_durations).unionByName(from_genres).distinct()


def facet_index(star: Star) -> DataFrame:
    """Which series hold each attribute value, as bitmaps over ranges of series ids.

    The table answers :func:`facets` under any selection; store it where users
    change their selections often.
    """
    placed = series_attributes(star).select(
        "attribute", "value", F.bitmap_bucket_number("id_serie").alias("bucket"), F.bitmap_bit_position("id_serie").alias("place")
    )
    return placed.groupBy("attribute", "value", "bucket").agg(F.bitmap_construct_agg("place").alias("series"))


def _allowed(attribute: str, values: Sequence[str | None]) -> Column:
    known = [v for v in values if v is not None]
    value = F.col("value")
    return (F.col("attribute") == attribute) & F.when(value.isNull(), F.lit(None in values)).otherwise(value.isin(known))


def facets(index: DataFrame, selections: Mapping[str, Sequence[str | None]] | None = None) -> DataFrame:
    """Distinct series per attribute value, among series passing every selected attribute.

    ``index`` comes from :func:`facet_index`.  A series passes an attribute when
    one of its values is selected; an empty selection passes all.
    """
    tests = [_allowed(attribute, values) for attribute, values in (selections or {}).items() if values]
    if tests:
        # Any selected value of an attribute, then all selected attributes.
        holders = index.where(reduce(lambda a, b: a | b, tests)).groupBy("attribute", "bucket").agg(F.bitmap_or_agg("series").alias("series"))
        passing = holders.groupBy("bucket").agg(F.bitmap_and_agg("series").alias("passing"), F.count(F.lit(1)).alias("passed"))
        both = index.join(passing.where(F.col("passed") == len(tests)).drop("passed"), "bucket")
        index = both.select("attribute", "value", "bucket", F.explode(F.array("series", "passing")).alias("series")).groupBy(
            "attribute", "value", "bucket"
        ).agg(F.bitmap_and_agg("series").alias("series"))
    return index.groupBy("attribute", "value").agg(F.sum(F.bitmap_count("series")).alias("series")).where("series > 0")


def modal_format(star: Star, k: int = 100) -> DataFrame:
    """Per attribute, the non-null value held by most of the ``k`` most popular series."""
    spark = star.fact.sparkSession
    popularity = star.fact.groupBy("id_serie").agg(F.max("popularidade").alias("popularidade"))
    chosen = (
        popularity.orderBy(F.col("popularidade").desc_nulls_last(), F.col("id_serie").asc())
        .limit(k)
        .select("id_serie")
    )
    attrs = series_attributes(star).join(chosen, "id_serie", "left_semi").where(F.col("value").isNotNull())
    counts = attrs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("series"))
    best = best_per_key(counts, ["attribute"], [F.col("series").desc(), F.col("value").asc()])
    names = spark.createDataFrame([(a,) for a in FACET_ATTRIBUTES], "attribute string")
    return names.join(best, "attribute", "left").select(
        "attribute", "value", F.coalesce(F.col("series"), F.lit(0)).cast("bigint").alias("series")
    )


# Queries over a source folder -------------------------------------------------


def named_view(rows: DataFrame, name: str) -> DataFrame:
    """Defines ``name`` as a session view, for use from SQL, and returns it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def popular_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return named_view(popular(series_star_of(spark, source_dir)), "popular_series")


def long_running_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return named_view(long_running(series_star_of(spark, source_dir)), "long_running_series")


def popular_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return named_view(languages_of_popular(series_star_of(spark, source_dir)), "popular_languages")


def series_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    return facets(stage(facet_index(series_star_of(spark, source_dir))))


def series_modal_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return modal_format(series_star_of(spark, source_dir))


# Reference statements (DuckDB) over the input tables, used by the tests ------

_SERIES_STAR_CTE = f"""
fato AS ({stars_module.SERIES_FACT_SQL}),
g AS ({stars_module.SERIES_GENRE_DIMENSION_SQL}),
s AS ({stars_module.SERIES_DIMENSION_SQL}),
d AS ({stars_module.SERIES_DURATION_DIMENSION_SQL}),
l AS ({stars_module.SERIES_LANGUAGE_DIMENSION_SQL})
"""

_QUALIFIES = "g.genero = 'Sci-Fi & Fantasy' AND f.nota_media >= 7 AND f.numero_votos >= 10 AND f.ano_lancamento >= 1984"

_YEARS_ON_AIR = """(year(f.data_ultima_exibicao) - year(f.data_primeira_exibicao)
   - CASE WHEN month(f.data_ultima_exibicao) < month(f.data_primeira_exibicao)
            OR (month(f.data_ultima_exibicao) = month(f.data_primeira_exibicao)
                AND day(f.data_ultima_exibicao) < day(f.data_primeira_exibicao)) THEN 1 ELSE 0 END)"""

_PER_SEASON = """CASE WHEN d.numero_temporadas <> 0
     THEN CAST(trunc(CAST(d.numero_episodios AS DOUBLE) / d.numero_temporadas) AS INTEGER) END"""

POPULAR_SERIES_SQL = f"""
WITH {_SERIES_STAR_CTE},
q AS (
  SELECT DISTINCT f.id_serie, s.titulo_principal, g.genero, f.popularidade, f.nota_media, f.numero_votos,
         s.pais_original, s.idioma_original, f.data_primeira_exibicao, f.data_ultima_exibicao, s.status
  FROM fato f JOIN g ON f.id_genero = g.id_genero JOIN s ON f.id_serie = s.id_serie
  WHERE {_QUALIFIES}
)
SELECT CAST(row_number() OVER w AS INTEGER) AS position, *
FROM q
WINDOW w AS (ORDER BY popularidade DESC NULLS LAST, id_serie ASC NULLS FIRST, pais_original ASC NULLS FIRST,
             idioma_original ASC NULLS FIRST, titulo_principal ASC NULLS FIRST, genero ASC NULLS FIRST,
             nota_media ASC NULLS FIRST, numero_votos ASC NULLS FIRST, data_primeira_exibicao ASC NULLS FIRST,
             data_ultima_exibicao ASC NULLS FIRST, status ASC NULLS FIRST)
QUALIFY position <= 100
"""

LONG_RUNNING_SERIES_SQL = f"""
WITH {_SERIES_STAR_CTE},
q AS (
  SELECT DISTINCT f.id_serie, s.titulo_principal, {_YEARS_ON_AIR} AS duracao_anos, d.numero_temporadas,
         {_PER_SEASON} AS media, g.genero, f.popularidade, f.nota_media, f.data_primeira_exibicao,
         f.data_ultima_exibicao, s.status
  FROM fato f JOIN g ON f.id_genero = g.id_genero JOIN d ON f.id_duracao = d.id_duracao
  JOIN s ON f.id_serie = s.id_serie
  WHERE {_QUALIFIES}
), top AS (
  SELECT * FROM q
  ORDER BY popularidade DESC NULLS LAST, id_serie, titulo_principal NULLS FIRST, duracao_anos NULLS FIRST,
           numero_temporadas NULLS FIRST, media NULLS FIRST, genero NULLS FIRST, nota_media NULLS FIRST,
           data_primeira_exibicao NULLS FIRST, data_ultima_exibicao NULLS FIRST, status NULLS FIRST
  LIMIT 100
), listed AS (
  SELECT DISTINCT titulo_principal, CAST(duracao_anos AS BIGINT) AS duracao_anos, numero_temporadas,
         media AS media_episodios_por_temporada, data_primeira_exibicao, data_ultima_exibicao, popularidade, nota_media
  FROM top
)
SELECT CAST(row_number() OVER (ORDER BY duracao_anos DESC NULLS LAST, popularidade DESC NULLS LAST,
       titulo_principal ASC NULLS FIRST, numero_temporadas ASC NULLS FIRST,
       media_episodios_por_temporada ASC NULLS FIRST, data_primeira_exibicao ASC NULLS FIRST,
       data_ultima_exibicao ASC NULLS FIRST, nota_media ASC NULLS FIRST) AS INTEGER) AS position, *
FROM listed
"""

POPULAR_LANGUAGES_SQL = f"""
WITH {_SERIES_STAR_CTE},
q AS (
  SELECT DISTINCT f.id_serie, s.titulo_principal, {_YEARS_ON_AIR} AS duracao_anos, d.numero_temporadas,
         {_PER_SEASON} AS media, s.pais_original, s.idioma_original, l.idioma, g.genero, f.popularidade,
         f.nota_media, f.data_primeira_exibicao, f.data_ultima_exibicao, s.status
  FROM fato f JOIN g ON f.id_genero = g.id_genero JOIN d ON f.id_duracao = d.id_duracao
  JOIN l ON f.id_idioma = l.id_idioma JOIN s ON f.id_serie = s.id_serie
  WHERE {_QUALIFIES}
), top AS (
  SELECT * FROM q
  ORDER BY popularidade DESC NULLS LAST, id_serie NULLS FIRST, pais_original NULLS FIRST,
           idioma_original NULLS FIRST, idioma NULLS FIRST, titulo_principal NULLS FIRST, duracao_anos NULLS FIRST,
           numero_temporadas NULLS FIRST, media NULLS FIRST, genero NULLS FIRST, nota_media NULLS FIRST,
           data_primeira_exibicao NULLS FIRST, data_ultima_exibicao NULLS FIRST, status NULLS FIRST
  LIMIT 500
)
SELECT idioma, count(*) AS quantidade FROM top WHERE idioma IS NOT NULL GROUP BY idioma
"""

_ATTRIBUTES = f"""
attrs AS (
  SELECT DISTINCT * FROM (
    SELECT id_serie, 'idioma_original' AS attribute, idioma_original AS value FROM s
    UNION ALL SELECT id_serie, 'pais_original', pais_original FROM s
    UNION ALL SELECT x.id_serie, 'numero_temporadas', CAST(d.numero_temporadas AS VARCHAR)
      FROM (SELECT DISTINCT id_serie, id_duracao FROM fato) x JOIN d ON x.id_duracao = d.id_duracao
    UNION ALL SELECT x.id_serie, 'tempo_minutos', CAST(d.tempo_minutos AS VARCHAR)
      FROM (SELECT DISTINCT id_serie, id_duracao FROM fato) x JOIN d ON x.id_duracao = d.id_duracao
    UNION ALL SELECT x.id_serie, 'media_episodios_por_temporada', CAST({_PER_SEASON} AS VARCHAR)
      FROM (SELECT DISTINCT id_serie, id_duracao FROM fato) x JOIN d ON x.id_duracao = d.id_duracao
    UNION ALL SELECT x.id_serie, 'genero', g.genero
      FROM (SELECT DISTINCT id_serie, id_genero FROM fato) x JOIN g ON x.id_genero = g.id_genero
  )
)
"""

SERIES_FACETS_SQL = f"""
WITH {_SERIES_STAR_CTE}, {_ATTRIBUTES}
SELECT attribute, value, count(DISTINCT id_serie) AS series FROM attrs GROUP BY attribute, value
"""

SERIES_MODAL_FORMAT_SQL = f"""
WITH {_SERIES_STAR_CTE}, {_ATTRIBUTES},
top AS (
  SELECT id_serie FROM (SELECT id_serie, max(popularidade) AS p FROM fato GROUP BY id_serie)
  ORDER BY p DESC NULLS LAST, id_serie LIMIT 100
),
counts AS (
  SELECT attribute, value, count(*) AS series FROM attrs
  WHERE id_serie IN (SELECT id_serie FROM top) AND value IS NOT NULL GROUP BY attribute, value
),
best AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY series DESC, value) = 1
),
names AS (
  SELECT unnest(['idioma_original', 'pais_original', 'numero_temporadas', 'tempo_minutos',
                 'media_episodios_por_temporada', 'genero']) AS attribute
)
SELECT n.attribute, b.value, coalesce(b.series, 0) AS series FROM names n LEFT JOIN best b ON n.attribute = b.attribute
"""
