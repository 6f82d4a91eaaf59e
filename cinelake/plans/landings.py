"""What each landing day brought to the lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.sources.tables import read_table

#: The landed tables.
DATASETS = ("movie_details", "series_details", "series_external_ids")


def changes_by_day(records: DataFrame) -> DataFrame:
    """Per day of ``landed_at``: records, distinct ids, and how many ids are new, changed, unchanged or absent.

    An id's latest record of the day is compared with its latest one of all
    earlier days, in every column but ``source_file`` and ``landed_at``.  Nulls
    equal each other.  An id is absent if only earlier days have it.
    """
    content = F.struct(*[c for c in records.columns if c not in ("source_file", "landed_at")])
    # One row per id and day before any window, so an id that lands often makes no long partition.
    daily = records.groupBy("id", F.to_date("landed_at").alias("dia")).agg(
        F.count("*").alias("records"), F.max_by(content, "landed_at").alias("content")
    )
    by_day = Window.partitionBy("id").orderBy("dia")
    new = F.lag("dia").over(by_day).isNull()
    same = F.col("content").eqNullSafe(F.lag("content").over(by_day))
    judged = daily.select("dia", "records", new.alias("new"), same.alias("same"))
    days = judged.groupBy("dia").agg(
        F.sum("records").alias("registros"), F.count("*").alias("titulos"), F.count_if("new").alias("novos"),
        F.count_if(~F.col("new") & ~F.col("same")).alias("alterados"), F.count_if(~F.col("new") & F.col("same")).alias("iguais"),
    )
    # One row per calendar day is left, few enough for one running total.
    seen = F.sum("novos").over(Window.partitionBy(F.lit(0)).orderBy("dia"))
    return days.withColumn("ausentes", seen - F.col("titulos"))


def landing_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes per landed table and day, so that a fetch that broke off or brought only known records stands out."""
    parts = [changes_by_day(read_table(spark, source_dir, name)).select(F.lit(name).alias("dataset"), "*") for name in DATASETS]
    return reduce(DataFrame.unionByName, parts)


def _changes_sql(table: str, fields: str) -> str:
    return f"""
    SELECT '{table}' AS dataset, d.dia, d.registros, count(*) AS titulos, count(*) FILTER (p.id IS NULL) AS novos,
           count(*) FILTER (p.id IS NOT NULL AND p.content IS DISTINCT FROM t.content) AS alterados,
           count(*) FILTER (p.id IS NOT NULL AND p.content IS NOT DISTINCT FROM t.content) AS iguais,
           (SELECT count(DISTINCT e.id) FROM {table} e WHERE e.landed_at::DATE < d.dia
            AND e.id NOT IN (SELECT s.id FROM {table} s WHERE s.landed_at::DATE = d.dia)) AS ausentes
    FROM (SELECT landed_at::DATE AS dia, count(*) AS registros FROM {table} GROUP BY 1) d
    JOIN (SELECT id, landed_at::DATE AS dia, arg_max(to_json([{fields}]), landed_at) AS content FROM {table} GROUP BY 1, 2) t ON t.dia = d.dia
    LEFT JOIN (SELECT x.dia, e.id, arg_max(to_json([{fields}]), e.landed_at) AS content
               FROM (SELECT DISTINCT landed_at::DATE AS dia FROM {table}) x JOIN {table} e ON e.landed_at::DATE < x.dia GROUP BY 1, 2) p
      ON p.dia = d.dia AND p.id = t.id
    GROUP BY d.dia, d.registros"""


def _json_fields(names: str) -> str:
    return ", ".join(f"to_json({name})" for name in names.split())


LANDING_CHANGES_SQL = " UNION ALL ".join([
    _changes_sql("movie_details", _json_fields(
        "imdb_id title original_title release_date genres budget revenue popularity vote_average vote_count adult"
    )),
    _changes_sql("series_details", _json_fields(
        "name original_name origin_country languages original_language genres first_air_date last_air_date episode_run_time "
        "number_of_episodes number_of_seasons popularity vote_average vote_count status"
    )),
    _changes_sql("series_external_ids", _json_fields("imdb_id")),
])
