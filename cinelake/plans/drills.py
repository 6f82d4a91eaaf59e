"""Small numeric reports: ledger balances, best-score means and top even values.

Each works on rows that Spark derives from the event and line-item tables, and
each bounds what it gathers per group before gathering it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ranking import top_n_per_group
from cinelake.sources.tables import read_table

AMOUNT = "decimal(18,2)"


def ledger_from_events(events: DataFrame) -> DataFrame:
    """Ledger rows: account = user, amount = value in cents (half-up), kind C for purchases else D."""
    return events.select(
        F.col("user_id").alias("account"),
        F.round(F.col("value").cast("decimal(38,10)"), 2).cast(AMOUNT).alias("amount"),
        F.when(F.col("event_type") == "purchase", F.lit("C")).otherwise(F.lit("D")).alias("kind"),
    )


def balances(ledger: DataFrame) -> DataFrame:
    """Per account: credits (kind C), debits (every other kind) and their difference."""
    zero = F.lit(0).cast("decimal(28,2)")
    sums = ledger.groupBy("account").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "C", F.col("amount"))), zero).alias("credits"),
        F.coalesce(F.sum(F.when(F.col("kind") != "C", F.col("amount"))), zero).alias("debits"),
    )
    return sums.select(
        "account", "credits", "debits", (F.col("credits") - F.col("debits")).cast("decimal(28,2)").alias("balance")
    )


def scores_from_lines(lines: DataFrame) -> DataFrame:
    """Scores: one per line item, entity = order key, score = quantity / 5 as an exact decimal."""
    return lines.select(
        F.col("l_orderkey").alias("entity"),
        (F.col("l_quantity").cast("decimal(12,2)") / F.lit(5)).cast("decimal(10,2)").alias("score"),
    ).where(F.col("score").isNotNull())


def best_three_mean(scores: DataFrame, n: int = 3) -> DataFrame:
    """Each entity's ``n`` best scores (descending) and their sum divided by ``n``, half-up to cents.

    The per-entity limit runs before the shuffle, so at most ``n`` scores per
    entity are ever gathered.
    """
    best = top_n_per_group(scores, ["entity"], [F.col("score").desc()], n, name="__rank")
    grouped = best.groupBy("entity").agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("best"),
        F.sum("score").alias("__sum"),
    )
    mean = F.round(F.col("__sum") / F.lit(n), 2).cast("decimal(10,2)")
    return grouped.select("entity", F.col("best").cast("array<decimal(10,2)>").alias("best"), mean.alias("mean"))


def top_even_values(values: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` largest even values (repeats kept), descending, and their sum, as one row."""
    evens = values.where((F.col(column) % 2) == 0).select(F.col(column).cast("bigint").alias("v"))
    top = evens.orderBy(F.col("v").desc()).limit(k)
    return top.agg(
        F.coalesce(F.sort_array(F.collect_list("v"), asc=False), F.array().cast("array<bigint>")).alias("top_values"),
        F.sum("v").cast("bigint").alias("total"),
    )


# Queries over a source folder -------------------------------------------------


def account_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return balances(ledger_from_events(read_table(spark, source_dir, "events")))


def best_three_score_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_three_mean(scores_from_lines(read_table(spark, source_dir, "lineitem")))


def top_five_even_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_even_values(read_table(spark, source_dir, "lineitem"), "l_partkey")


# Reference statements (DuckDB) over the input tables, used by the tests ------

BALANCES_SQL = """
WITH l AS (
  SELECT user_id AS account, CAST(round(CAST(value AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount,
         CASE WHEN event_type = 'purchase' THEN 'C' ELSE 'D' END AS kind
  FROM events
), s AS (
  SELECT account, coalesce(sum(amount) FILTER (WHERE kind = 'C'), 0) AS credits,
         coalesce(sum(amount) FILTER (WHERE kind <> 'C'), 0) AS debits
  FROM l GROUP BY account
)
SELECT account, credits, debits, credits - debits AS balance FROM s
"""

BEST_THREE_MEAN_SQL = """
WITH s AS (
  SELECT l_orderkey AS entity, CAST(CAST(l_quantity AS DECIMAL(12,2)) / 5 AS DECIMAL(10,2)) AS score
  FROM lineitem WHERE l_quantity IS NOT NULL
), r AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY entity ORDER BY score DESC) <= 3
)
SELECT entity, list(score ORDER BY score DESC) AS best, CAST(round(sum(score) / 3, 2) AS DECIMAL(10,2)) AS mean
FROM r GROUP BY entity
"""

TOP_EVEN_VALUES_SQL = """
WITH t AS (SELECT l_partkey AS v FROM lineitem WHERE l_partkey % 2 = 0 ORDER BY v DESC LIMIT 5)
SELECT coalesce(list(v ORDER BY v DESC), []) AS top_values, CAST(sum(v) AS BIGINT) AS total FROM t
"""
