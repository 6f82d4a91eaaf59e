"""Aggregations shared by the reports: profiles, shares and exact medians."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.missing import is_missing_text
from cinelake.operators.ranking import running_totals


def profile_missing(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    total_name: str = "total_records",
) -> DataFrame:
    """One row: the row count and, per column, how many rows miss a value.

    ``columns`` pairs each input column with its output name.  A text column
    misses a value when it is null, empty or ``\\N``; any other column only
    when it is null.  All counts come from a single aggregation pass.
    """
    measures = [F.count(F.lit(1)).alias(total_name)]
    for source, out in columns:
        is_text = df.schema[source].dataType.typeName() == "string"
        missing = is_missing_text(F.col(source)) if is_text else F.col(source).isNull()
        measures.append(F.count_if(missing).alias(out))
    return df.agg(*measures)


def shares(df: DataFrame, key: str, count_name: str, share_name: str = "share") -> DataFrame:
    """Row count per value of ``key`` and its percentage of all rows.

    The total is a scalar subquery, so no window over all groups is needed.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(share_name, F.lit(100.0) * F.col(count_name) / total)


def attach_group_count(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Adds to every row the number of rows sharing its key (null keys form one group).

    The counts come from a partial aggregation joined back on the key, not from
    a window: a window would move all rows of a key into one task, while the
    join lets Spark broadcast the counts when they are small or split a skewed
    key under adaptive execution.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    renamed = counts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], name)
    condition = None
    for i, k in enumerate(keys):
        test = df[k].eqNullSafe(F.col(f"__k{i}"))
        condition = test if condition is None else condition & test
    return df.join(renamed, condition, "inner").select(*df.columns, name)


def collapse_rare(
    df: DataFrame, key: str, count_name: str, threshold_pct: float, label: str
) -> DataFrame:
    """Relabels values whose share is strictly below ``threshold_pct`` as ``label``, then recounts."""
    first = shares(df, key, count_name)
    relabelled = first.select(
        F.when(F.col("share") < threshold_pct, F.lit(label)).otherwise(F.col(key)).alias(key),
        F.col(count_name),
    )
    regrouped = relabelled.groupBy(key).agg(F.sum(count_name).alias(count_name))
    total = regrouped.agg(F.sum(count_name)).scalar()
    return regrouped.withColumn("share", F.lit(100.0) * F.col(count_name) / total)


def exact_median(df: DataFrame, keys: Sequence[str], column: str, name: str = "median") -> DataFrame:
    """Exact median of ``column`` per group: the middle value, or the mean of the two middle ones.

    Rows are first reduced to (group, value, count) with map-side partial
    aggregation.  Running counts over these values find the middle; a group with
    very many values is spread over tasks.
    """
    value = F.col(column)
    counts = df.where(value.isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("__c"))
    sizes = counts.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.sum("__c").alias("__n"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    placed = running_totals(counts, keys, [column], {"__hi": F.col("__c")}).join(sizes, same).withColumn(
        "__lo", F.col("__hi") - F.col("__c") + 1
    )
    low_mid = F.floor((F.col("__n") + 1) / 2)
    high_mid = F.floor(F.col("__n") / 2) + 1

    def covers(pos: Column) -> Column:
        return (pos >= F.col("__lo")) & (pos <= F.col("__hi"))

    middle = placed.where(covers(low_mid) | covers(high_mid))
    return middle.groupBy(*keys).agg(F.avg(value).cast("double").alias(name))


def exact_mean(column: str) -> Column:
    """Mean of a decimal column as a double: the exact sum over the count, since ``avg`` rounds to a few places."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))
