"""Film analyses over the film profit star: the flagship view and dashboard rankings.

Every function takes the star's tables as DataFrames, so the same code runs on
freshly built plans or on the catalog tables of a written lake.  A film's money
repeats on each of its genre rows; rankings across films therefore take each
film once, and per-genre totals take each (film, genre) pair once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import date_literal, month_name
from cinelake.operators.ranking import top_k
from cinelake.plans import stars as stars_module
from cinelake.plans.stars import Star, movie_star_of


def co_genre_counts(
    fact: DataFrame,
    genres: DataFrame,
    anchor: str = "Fantasy",
    since: dt.date | str = "2001-01-01",
    k: int = 100,
) -> DataFrame:
    """Among the ``k`` most profitable ``anchor`` films released since ``since``, counts each genre.

    Films are ranked by profit (nulls last), ties by film id; their genre rows
    are then counted, the anchor included.
    """
    rows = (
        fact.join(genres, "id_genero")
        .where(F.col("data_lancamento") >= date_literal(since))
        .select("id_filme", "id_genero", "genero", "data_lancamento", "lucro")
        .distinct()
    )
    chosen = (
        rows.where(F.col("genero") == anchor)
        .orderBy(F.col("lucro").desc_nulls_last(), F.col("id_filme").asc())
        .limit(k)
        .select("id_filme")
    )
    members = rows.join(chosen, "id_filme", "left_semi")
    return members.groupBy("genero").agg(F.count(F.lit(1)).alias("quantidade"))


def films_once(star: Star) -> DataFrame:
    """One row per film: its money (shared by its fact rows) and its smallest title."""
    money = star.fact.groupBy("id_filme").agg(
        F.max("orcamento").alias("orcamento"), F.max("receita").alias("receita")
    )
    titles = star["dim_filmes"].groupBy("id_filme").agg(F.min("titulo_principal").alias("titulo_principal"))
    films = money.join(titles, "id_filme", "left")
    return films.select(
        "id_filme",
        "titulo_principal",
        "orcamento",
        "receita",
        (F.col("receita") - F.col("orcamento")).alias("lucro"),
    )


def return_pct(lucro: str = "lucro", orcamento: str = "orcamento"):
    """100 * profit / budget as a double; null for a zero budget."""
    return F.try_divide(F.lit(100.0) * F.col(lucro), F.col(orcamento).cast("double"))


def rank_by_profit(star: Star, k: int = 10) -> DataFrame:
    order = [F.col("lucro").desc_nulls_last(), F.col("id_filme").asc()]
    return top_k(films_once(star), order, k).select(
        "position", "id_filme", "titulo_principal", "orcamento", "receita", "lucro"
    )


def rank_by_return(star: Star, k: int = 10) -> DataFrame:
    films = films_once(star).withColumn("retorno_pct", return_pct()).where(F.col("retorno_pct").isNotNull())
    order = [F.col("retorno_pct").desc(), F.col("id_filme").asc()]
    return top_k(films, order, k).select("position", "id_filme", "titulo_principal", "orcamento", "lucro", "retorno_pct")


def composition(star: Star, k: int = 10) -> DataFrame:
    """Best returns split revenue into profit and budget; worst split budget into revenue and loss."""
    films = films_once(star).withColumn("retorno_pct", return_pct()).where(F.col("orcamento") != 0)
    hundred = F.lit(100.0)
    best = top_k(films, [F.col("retorno_pct").desc(), F.col("id_filme").asc()], k).select(
        F.lit("best").alias("branch"),
        "position",
        "id_filme",
        "retorno_pct",
        F.try_divide(hundred * F.col("lucro"), F.col("receita").cast("double")).alias("first_share"),
        F.try_divide(hundred * F.col("orcamento"), F.col("receita").cast("double")).alias("second_share"),
    )
    worst = top_k(films, [F.col("retorno_pct").asc(), F.col("id_filme").asc()], k).select(
        F.lit("worst").alias("branch"),
        "position",
        "id_filme",
        "retorno_pct",
        F.try_divide(hundred * F.col("receita"), F.col("orcamento").cast("double")).alias("first_share"),
        F.try_divide(
            hundred * (F.col("orcamento") - F.col("receita")), F.col("orcamento").cast("double")
        ).alias("second_share"),
    )
    return best.unionByName(worst)


def film_genre_pairs(star: Star) -> DataFrame:
    """Each (film, genre) pair once, with the film's money; genre rows without an id drop."""
    return (
        star.fact.join(star["dim_generos_filmes"], "id_genero")
        .select("id_filme", "genero", "lucro", "orcamento", "data_lancamento")
        .distinct()
    )


def profitable_by_genre(star: Star) -> DataFrame:
    pairs = film_genre_pairs(star).where(F.col("lucro") > 0)
    return pairs.groupBy("genero").agg(F.count_distinct("id_filme").alias("quantidade"))


def returns_by_genre(star: Star) -> DataFrame:
    """100 * total profit / total budget per genre: a ratio of sums."""
    pairs = film_genre_pairs(star).select("id_filme", "genero", "lucro", "orcamento").distinct()
    totals = pairs.groupBy("genero").agg(
        F.sum("lucro").alias("total_lucro"), F.sum("orcamento").alias("total_orcamento")
    )
    return totals.withColumn("retorno_pct", return_pct("total_lucro", "total_orcamento"))


def months_of_best_genre(star: Star) -> DataFrame:
    """Profitable films per release month within the genre of best percentage return."""
    best = (
        returns_by_genre(star)
        .where(F.col("retorno_pct").isNotNull())
        .orderBy(F.col("retorno_pct").desc(), F.col("genero").asc())
        .limit(1)
        .select("genero")
    )
    films = (
        film_genre_pairs(star)
        .join(best, "genero", "left_semi")
        .where((F.col("lucro") > 0) & F.col("data_lancamento").isNotNull())
    )
    return films.groupBy("genero", F.month("data_lancamento").alias("mes")).agg(
        F.count_distinct("id_filme").alias("quantidade")
    ).select("genero", "mes", month_name(F.make_date(F.lit(2000), F.col("mes"), F.lit(1))).alias("nome_mes"), "quantidade")


# Queries over a source folder -------------------------------------------------


def film_top_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_by_profit(movie_star_of(spark, source_dir))


def film_top_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return rank_by_return(movie_star_of(spark, source_dir))


def film_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    return composition(movie_star_of(spark, source_dir))


def profitable_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return profitable_by_genre(movie_star_of(spark, source_dir))


def genre_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns_by_genre(movie_star_of(spark, source_dir))


def release_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return months_of_best_genre(movie_star_of(spark, source_dir, materialized=True))


# Reference statements (DuckDB) over the input tables, used by the tests ------

_STAR_CTE = f"""
fato AS ({stars_module.FILM_FACT_SQL}),
dim_generos AS ({stars_module.FILM_GENRE_DIMENSION_SQL}),
dim_filmes AS ({stars_module.FILM_DIMENSION_SQL})
"""

CO_GENRE_COUNTS_SQL = f"""
WITH {_STAR_CTE},
r AS (
  SELECT DISTINCT f.id_filme, f.id_genero, g.genero, f.data_lancamento, f.lucro
  FROM fato f JOIN dim_generos g ON f.id_genero = g.id_genero
  WHERE f.data_lancamento >= DATE '2001-01-01'
), t AS (
  SELECT id_filme FROM r WHERE genero = 'Fantasy' ORDER BY lucro DESC NULLS LAST, id_filme LIMIT 100
)
SELECT genero, count(*) AS quantidade FROM r WHERE id_filme IN (SELECT id_filme FROM t) GROUP BY genero
"""

_FILMS_ONCE = """
films AS (
  SELECT m.id_filme, t.titulo_principal, m.orcamento, m.receita, m.receita - m.orcamento AS lucro
  FROM (SELECT id_filme, max(orcamento) AS orcamento, max(receita) AS receita FROM fato GROUP BY id_filme) m
  LEFT JOIN (SELECT id_filme, min(titulo_principal) AS titulo_principal FROM dim_filmes GROUP BY id_filme) t
    ON m.id_filme = t.id_filme
)
"""

PROFIT_RANKING_SQL = f"""
WITH {_STAR_CTE}, {_FILMS_ONCE}
SELECT CAST(row_number() OVER (ORDER BY lucro DESC NULLS LAST, id_filme) AS INTEGER) AS position,
       id_filme, titulo_principal, orcamento, receita, lucro
FROM films ORDER BY lucro DESC NULLS LAST, id_filme LIMIT 10
"""

RETURN_RANKING_SQL = f"""
WITH {_STAR_CTE}, {_FILMS_ONCE},
r AS (SELECT *, 100.0 * lucro / orcamento AS retorno_pct FROM films WHERE orcamento <> 0)
SELECT CAST(row_number() OVER (ORDER BY retorno_pct DESC, id_filme) AS INTEGER) AS position,
       id_filme, titulo_principal, orcamento, lucro, retorno_pct
FROM r ORDER BY retorno_pct DESC, id_filme LIMIT 10
"""

COMPOSITION_SQL = f"""
WITH {_STAR_CTE}, {_FILMS_ONCE},
r AS (SELECT *, 100.0 * lucro / orcamento AS retorno_pct FROM films WHERE orcamento <> 0),
best AS (
  SELECT 'best' AS branch, CAST(row_number() OVER (ORDER BY retorno_pct DESC, id_filme) AS INTEGER) AS position,
         id_filme, retorno_pct,
         CASE WHEN receita <> 0 THEN 100.0 * lucro / receita END AS first_share,
         CASE WHEN receita <> 0 THEN 100.0 * orcamento / receita END AS second_share
  FROM r ORDER BY retorno_pct DESC, id_filme LIMIT 10
), worst AS (
  SELECT 'worst' AS branch, CAST(row_number() OVER (ORDER BY retorno_pct ASC, id_filme) AS INTEGER) AS position,
         id_filme, retorno_pct,
         100.0 * receita / orcamento AS first_share,
         100.0 * (orcamento - receita) / orcamento AS second_share
  FROM r ORDER BY retorno_pct ASC, id_filme LIMIT 10
)
SELECT * FROM best UNION ALL SELECT * FROM worst
"""

_PAIRS = """
pairs AS (
  SELECT DISTINCT f.id_filme, g.genero, f.lucro, f.orcamento, f.data_lancamento
  FROM fato f JOIN dim_generos g ON f.id_genero = g.id_genero
)
"""

PROFITABLE_GENRES_SQL = f"""
WITH {_STAR_CTE}, {_PAIRS}
SELECT genero, count(DISTINCT id_filme) AS quantidade FROM pairs WHERE lucro > 0 GROUP BY genero
"""

_GENRE_RETURNS = """
genre_returns AS (
  SELECT genero, CAST(sum(lucro) AS BIGINT) AS total_lucro, CAST(sum(orcamento) AS BIGINT) AS total_orcamento,
         CASE WHEN sum(orcamento) <> 0 THEN 100.0 * sum(lucro) / sum(orcamento) END AS retorno_pct
  FROM (SELECT DISTINCT id_filme, genero, lucro, orcamento FROM pairs) GROUP BY genero
)
"""

GENRE_RETURNS_SQL = f"WITH {_STAR_CTE}, {_PAIRS}, {_GENRE_RETURNS} SELECT * FROM genre_returns"

RELEASE_MONTHS_SQL = f"""
WITH {_STAR_CTE}, {_PAIRS}, {_GENRE_RETURNS},
best AS (
  SELECT genero FROM genre_returns WHERE retorno_pct IS NOT NULL ORDER BY retorno_pct DESC, genero LIMIT 1
)
SELECT p.genero, month(p.data_lancamento) AS mes, monthname(p.data_lancamento) AS nome_mes,
       count(DISTINCT p.id_filme) AS quantidade
FROM pairs p JOIN best b ON p.genero = b.genero
WHERE p.lucro > 0 AND p.data_lancamento IS NOT NULL
GROUP BY 1, 2, 3
"""
