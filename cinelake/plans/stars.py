"""The two refined stars: film profit and series format.

Each dimension is built from the narrowest projection of the wide table that
holds it, then made distinct with map-side partial aggregation.  Surrogate ids
(languages, durations) are numbered over distinct values only, never over the
exploded rows, and without a single-task window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import calendar_parts
from cinelake.operators.lineage import materialize, stage
from cinelake.operators.ranking import dense_ids
from cinelake.plans import wide as wide_plans

# Table name and partition columns of each star table, as written to the lake.
MOVIE_STAR_LAYOUT = {
    "fato_lucro_filmes": ("id_genero",),
    "dim_filmes": (),
    "dim_datas": ("ano",),
    "dim_generos_filmes": ("genero",),
}

SERIES_STAR_LAYOUT = {
    "fato_formato_series": ("id_genero",),
    "dim_series": ("status", "pais_original"),
    "dim_primeira_exibicao": ("ano",),
    "dim_ultima_exibicao": ("ano",),
    "dim_generos_series": ("genero",),
    "dim_idiomas": ("idioma",),
    "dim_duracao": ("numero_temporadas", "numero_episodios"),
}


@dataclass
class Star:
    """A fact table, its dimensions, and where each goes when written.

    Tables are built on first use, so asking for one dimension does not plan
    (or materialize ids for) the others.
    """

    fact_name: str
    builders: dict[str, Callable[[], DataFrame]]
    layout: dict[str, tuple[str, ...]]
    _built: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        return self[self.fact_name]

    @property
    def names(self) -> list[str]:
        return list(self.layout)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self.builders[name]()
        return self._built[name]

    def with_stored_fact(self) -> Star:
        """This star with its fact computed once and read back by column, for callers that read it several times."""
        return replace(self, _built={**self._built, self.fact_name: stage(self.fact)})


def build_movie_star(wide: DataFrame) -> Star:
    """Film profit star: a fact of film, genre, release date and money, with three dimensions."""
    fact = wide.select(
        F.col("id_movie").alias("id_filme"),
        "id_genero",
        "data_lancamento",
        "orcamento",
        "receita",
        (F.col("receita") - F.col("orcamento")).alias("lucro"),
    ).distinct()
    films = wide.select(
        F.col("id_movie").alias("id_filme"), "id_imdb", "titulo_principal", "titulo_original"
    ).distinct()
    parts = calendar_parts(F.col("data_lancamento"))
    dates = wide.select(
        "data_lancamento",
        F.col("ano_lancamento").alias("ano"),
        parts["mes"].alias("mes"),
        parts["nome_mes"].alias("nome_mes"),
        parts["dia"].alias("dia"),
    ).distinct()
    genres = wide.select("id_genero", "genero").distinct()
    return Star(
        "fato_lucro_filmes",
        {
            "fato_lucro_filmes": lambda: fact,
            "dim_filmes": lambda: films,
            "dim_datas": lambda: dates,
            "dim_generos_filmes": lambda: genres,
        },
        MOVIE_STAR_LAYOUT,
    )


def _air_date_dimension(wide: DataFrame, column: str) -> DataFrame:
    parts = calendar_parts(F.col(column))
    return wide.select(
        column,
        F.year(column).alias("ano"),
        parts["mes"].alias("mes"),
        parts["nome_mes"].alias("nome_mes"),
        parts["dia"].alias("dia"),
    ).distinct()


def build_series_star(wide: DataFrame, language_ids: DataFrame | None = None, duration_ids: DataFrame | None = None) -> Star:
    """Series format star: a fact with language and duration ids, and six dimensions.

    The wide rows feed seven projections; callers that write the whole star
    should persist ``wide`` first so it is computed once.  Without given ids,
    which must cover all values, languages and durations are numbered here.
    """
    ids: dict[str, DataFrame] = {}
    if language_ids is not None:
        ids["lang"] = language_ids
    if duration_ids is not None:
        ids["dur"] = duration_ids

    def languages() -> DataFrame:
        if "lang" not in ids:
            ids["lang"] = dense_ids(wide, ["idioma"], "id_idioma")
        return ids["lang"]

    def durations() -> DataFrame:
        if "dur" not in ids:
            ids["dur"] = dense_ids(wide, ["numero_temporadas", "numero_episodios", "tempo_minutos"], "id_duracao")
        return ids["dur"]

    def fact() -> DataFrame:
        lang, dur = languages(), durations()
        # Distinct first: the rows of a series per country and original language never reach the joins.
        rows = wide.select(
            "id_serie", "data_primeira_exibicao", "ano_lancamento", "data_ultima_exibicao", "ano_termino", "id_genero",
            "idioma", "numero_temporadas", "numero_episodios", "tempo_minutos", "popularidade", "nota_media", "numero_votos",
        ).distinct()
        keyed = rows.join(lang, rows["idioma"].eqNullSafe(lang["idioma"]), "left").drop(lang["idioma"])
        keyed = keyed.join(
            dur,
            keyed["numero_temporadas"].eqNullSafe(dur["numero_temporadas"])
            & keyed["numero_episodios"].eqNullSafe(dur["numero_episodios"])
            & keyed["tempo_minutos"].eqNullSafe(dur["tempo_minutos"]),
            "left",
        ).drop(dur["numero_temporadas"], dur["numero_episodios"], dur["tempo_minutos"])
        return keyed.select(
            "id_serie", "data_primeira_exibicao", "ano_lancamento", "data_ultima_exibicao", "ano_termino",
            "id_genero", "id_idioma", "id_duracao", "popularidade", "nota_media", "numero_votos",
        )

    builders = {
        "fato_formato_series": fact,
        "dim_series": lambda: wide.select(
            "id_serie", "id_imdb", "titulo_principal", "titulo_original", "pais_original",
            "idioma_original", "status",
        ).distinct(),
        "dim_primeira_exibicao": lambda: _air_date_dimension(wide, "data_primeira_exibicao"),
        "dim_ultima_exibicao": lambda: _air_date_dimension(wide, "data_ultima_exibicao"),
        "dim_generos_series": lambda: wide.select("id_genero", "genero").distinct(),
        "dim_idiomas": lambda: languages().select("id_idioma", "idioma"),
        "dim_duracao": lambda: durations().select(
            "id_duracao", "tempo_minutos", "numero_episodios", "numero_temporadas"
        ),
    }
    return Star("fato_formato_series", builders, SERIES_STAR_LAYOUT)


def movie_star_of(spark: SparkSession, source_dir: str, materialized: bool = False) -> Star:
    """The film star over the input tables in ``source_dir``.

    With ``materialized`` the wide rows are computed once and checkpointed, for
    callers that go on to read several of the star's tables.
    """
    wide = wide_plans.movies_wide(spark, source_dir)
    return build_movie_star(materialize(wide) if materialized else wide)


def series_star_of(spark: SparkSession, source_dir: str) -> Star:
    """The series star over the input tables in ``source_dir``.

    The wide rows are checkpointed first: the fact alone reads them three
    times (rows, language ids, duration ids), and the id numbering must see
    the same rows every time.
    """
    return build_series_star(materialize(wide_plans.series_wide(spark, source_dir)))


# Queries over a source folder -------------------------------------------------


def movie_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film profit fact table."""
    return movie_star_of(spark, source_dir).fact


def movie_dim_films(spark: SparkSession, source_dir: str) -> DataFrame:
    return movie_star_of(spark, source_dir)["dim_filmes"]


def movie_dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return movie_star_of(spark, source_dir)["dim_datas"]


def movie_dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return movie_star_of(spark, source_dir)["dim_generos_filmes"]


def series_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The series format fact table."""
    return series_star_of(spark, source_dir).fact


def series_dim_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_series"]


def series_dim_first_air_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_primeira_exibicao"]


def series_dim_last_air_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_ultima_exibicao"]


def series_dim_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_idiomas"]


def series_dim_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_duracao"]


def series_dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_star_of(spark, source_dir)["dim_generos_series"]


# Reference statements (DuckDB) over the input tables, used by the tests ------

FILM_FACT_SQL = f"""
SELECT DISTINCT id_movie AS id_filme, id_genero, data_lancamento, orcamento, receita,
       receita - orcamento AS lucro
FROM ({wide_plans.MOVIES_WIDE_SQL})
"""

FILM_DIMENSION_SQL = f"""
SELECT DISTINCT id_movie AS id_filme, id_imdb, titulo_principal, titulo_original
FROM ({wide_plans.MOVIES_WIDE_SQL})
"""

FILM_DATE_DIMENSION_SQL = f"""
SELECT DISTINCT data_lancamento, ano_lancamento AS ano, month(data_lancamento) AS mes,
       monthname(data_lancamento) AS nome_mes, day(data_lancamento) AS dia
FROM ({wide_plans.MOVIES_WIDE_SQL})
"""

FILM_GENRE_DIMENSION_SQL = f"SELECT DISTINCT id_genero, genero FROM ({wide_plans.MOVIES_WIDE_SQL})"

SERIES_LANGUAGE_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY idioma ASC NULLS FIRST) AS INTEGER) AS id_idioma, idioma
FROM (SELECT DISTINCT idioma FROM ({wide_plans.SERIES_WIDE_SQL}))
"""

SERIES_DURATION_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY numero_temporadas ASC NULLS FIRST, numero_episodios ASC NULLS FIRST,
                                     tempo_minutos ASC NULLS FIRST) AS INTEGER) AS id_duracao,
       tempo_minutos, numero_episodios, numero_temporadas
FROM (SELECT DISTINCT numero_temporadas, numero_episodios, tempo_minutos FROM ({wide_plans.SERIES_WIDE_SQL}))
"""

SERIES_FACT_SQL = f"""
SELECT DISTINCT w.id_serie, w.data_primeira_exibicao, w.ano_lancamento, w.data_ultima_exibicao, w.ano_termino,
       w.id_genero, l.id_idioma, d.id_duracao, w.popularidade, w.nota_media, w.numero_votos
FROM ({wide_plans.SERIES_WIDE_SQL}) w
LEFT JOIN ({SERIES_LANGUAGE_DIMENSION_SQL}) l ON w.idioma IS NOT DISTINCT FROM l.idioma
LEFT JOIN ({SERIES_DURATION_DIMENSION_SQL}) d
  ON w.numero_temporadas IS NOT DISTINCT FROM d.numero_temporadas
 AND w.numero_episodios IS NOT DISTINCT FROM d.numero_episodios
 AND w.tempo_minutos IS NOT DISTINCT FROM d.tempo_minutos
"""

SERIES_DIMENSION_SQL = f"""
SELECT DISTINCT id_serie, id_imdb, titulo_principal, titulo_original, pais_original, idioma_original, status
FROM ({wide_plans.SERIES_WIDE_SQL})
"""


def _air_date_dimension_sql(column: str) -> str:
    return f"""
SELECT DISTINCT {column}, year({column}) AS ano, month({column}) AS mes, monthname({column}) AS nome_mes,
       day({column}) AS dia
FROM ({wide_plans.SERIES_WIDE_SQL})
"""


SERIES_FIRST_AIR_DIMENSION_SQL = _air_date_dimension_sql("data_primeira_exibicao")
SERIES_LAST_AIR_DIMENSION_SQL = _air_date_dimension_sql("data_ultima_exibicao")
SERIES_GENRE_DIMENSION_SQL = f"SELECT DISTINCT id_genero, genero FROM ({wide_plans.SERIES_WIDE_SQL})"
