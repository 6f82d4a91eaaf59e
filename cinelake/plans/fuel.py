"""Biodiesel flow summary between regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import run_date_text
from cinelake.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2024, 7, 5)


def flow_summary(
    flows: DataFrame,
    as_of: dt.date | str = DEFAULT_RUN_DATE,
    origin: str = "SUL",
    destination: str = "NORDESTE",
    route: tuple[str, str] = ("NORDESTE", "SUDESTE"),
) -> DataFrame:
    """One row over flows from ``origin``, to ``destination``, or along ``route``.

    Region names compare exactly, so padded or lower-case names do not match.
    The row carries the run date as ``05 JULY, 2024``, the volume total and
    mean, the number of kept rows and how many of them follow ``route``.
    """
    on_route = (F.col("regiao_origem") == route[0]) & (F.col("regiao_destino") == route[1])
    kept = flows.where(
        (F.col("regiao_origem") == origin) | (F.col("regiao_destino") == destination) | on_route
    )
    return kept.agg(
        F.sum("vendas_biodiesel").alias("total"),
        F.avg("vendas_biodiesel").alias("media"),
        F.count(F.lit(1)).alias("qtd_vendas"),
        F.count_if(on_route).alias("qtd_nordeste_sudeste"),
    ).select(run_date_text(as_of).alias("data_processamento"), "total", "media", "qtd_vendas", "qtd_nordeste_sudeste")


def fuel_flow_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return flow_summary(read_table(spark, source_dir, "fuel_flows"))


# Reference statement (DuckDB) over the input table, used by the tests --------

FLOW_SUMMARY_SQL = """
SELECT upper(strftime(DATE '2024-07-05', '%d %B, %Y')) AS data_processamento,
       sum(vendas_biodiesel) AS total, avg(vendas_biodiesel) AS media, count(*) AS qtd_vendas,
       count(*) FILTER (WHERE regiao_origem = 'NORDESTE' AND regiao_destino = 'SUDESTE') AS qtd_nordeste_sudeste
FROM fuel_flows
WHERE regiao_origem = 'SUL' OR regiao_destino = 'NORDESTE'
   OR (regiao_origem = 'NORDESTE' AND regiao_destino = 'SUDESTE')
"""
