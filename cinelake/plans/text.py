"""Text reports: word frequencies over a corpus and common first names per decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import text_number, words
from cinelake.operators.ranking import top_n_per_group
from cinelake.sources.tables import read_table


def word_frequencies(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word over all texts, Unicode-aware.

    Whole texts are tokenized in the JVM; counts are combined map-side before the
    shuffle, so a very frequent word costs one row per task.
    """
    tokens = texts.select(F.explode(words(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def common_first_names(
    cast_rows: DataFrame, since: int = 1950, n: int = 3, name: str = "nomeArtista", born: str = "anoNascimento"
) -> DataFrame:
    """The ``n`` first names held by the most distinct cast members per birth decade since ``since``.

    A cast member is a distinct (name, birth year) pair; repeated cast rows and
    titles add nothing.
    """
    year = text_number(F.col(born), "int")
    members = (
        cast_rows.select(F.col(name).alias("name"), year.alias("year"))
        .where(F.col("year").isNotNull() & (F.col("year") >= since) & F.col("name").isNotNull())
        .distinct()
    )
    named = members.select(
        F.substring_index(F.trim(F.col("name")), " ", 1).alias("first_name"),
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decada"),
    )
    counts = named.groupBy("decada", "first_name").agg(F.count(F.lit(1)).alias("artistas"))
    top = top_n_per_group(counts, ["decada"], [F.col("artistas").desc(), F.col("first_name").asc()], n)
    return top.select("decada", F.col("position").cast("int").alias("position"), "first_name", "artistas")


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_frequencies(read_table(spark, source_dir, "documents"))


def top_names_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return common_first_names(read_table(spark, source_dir, "local_movies"))


# Reference statements (DuckDB) over the input tables, used by the tests ------

# RE2 has no Unicode \s; Unicode white space is the separators plus tab to
# carriage return and the next-line character.
WORD_FREQUENCIES_SQL = r"""
WITH t AS (
  SELECT unnest(string_split_regex(
           regexp_replace(text, '[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{85}]', '', 'g'),
           '[\p{Z}\x{09}-\x{0D}\x{85}]+')) AS w
  FROM documents
)
SELECT lower(w) AS word, count(*) AS count FROM t WHERE w <> '' GROUP BY 1
"""

COMMON_FIRST_NAMES_SQL = """
WITH m AS (
  SELECT DISTINCT nomeArtista AS name, TRY_CAST(trim(anoNascimento) AS INTEGER) AS year FROM local_movies
), k AS (
  SELECT split_part(trim(name), ' ', 1) AS first_name, CAST(floor(year / 10) * 10 AS INTEGER) AS decada
  FROM m WHERE year IS NOT NULL AND year >= 1950 AND name IS NOT NULL
), c AS (SELECT decada, first_name, count(*) AS artistas FROM k GROUP BY 1, 2)
SELECT decada, CAST(row_number() OVER (PARTITION BY decada ORDER BY artistas DESC, first_name) AS INTEGER)
       AS position, first_name, artistas
FROM c QUALIFY position <= 3
"""
