"""Ordering, top-k and gap-free numbering.

Spark evaluates a window without a partition key in one task, which does not
scale.  Here a global position is only computed that way over a bounded number
of rows (after a ``limit``); numbering a whole table goes through
``number_rows``, which range-partitions the rows, materializes them once, and
adds per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.lineage import materialize

_PART, _MID, _OFFSET = "__part", "__mid", "__offset"


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` (all if fewer), numbered 1..k in ``name``.

    Spark runs this as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; the numbering window sees only those ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "position"
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered within the group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window))
    return ranked.where(F.col(name) <= n)


def kth_largest(df: DataFrame, column: str, k: int) -> Column:
    """A scalar subquery: the ``k``-th largest non-null value, counting repeats.

    With fewer than ``k`` values it is the smallest of them.
    """
    top = df.where(F.col(column).isNotNull()).orderBy(F.col(column).desc()).limit(k)
    return top.agg(F.min(column)).scalar()


def top_k_with_ties(df: DataFrame, column: str, k: int) -> DataFrame:
    """Every row whose ``column`` is at least the ``k``-th largest value; nulls never qualify."""
    return df.where(F.col(column) >= kth_largest(df, column, k))


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Numbers all rows 1, 2, ... under ``order`` without a single-task window.

    Rows are range-partitioned and sorted on ``order`` and materialized once,
    so partition ``p`` holds a contiguous slice; each row's number is its index
    inside the slice plus the sizes of the slices before it.  Only the table of
    per-partition counts (one row per partition) is broadcast.  Without an
    explicit ``partitions``, adaptive execution merges neighbouring ranges to
    its advisory partition size, so a small input (the distinct values of a
    dimension, say) is not spread over thousands of nearly empty partitions.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    staged = materialize(ranged.sortWithinPartitions(*order))
    tagged = staged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MID),
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PART)
        .count()
        .select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    )
    local_index = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col(_OFFSET) + local_index + F.lit(1)
    )
    return numbered.select(name, *df.columns)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Adds running totals within each key, also when one key holds most of the rows.

    ``totals`` names the expressions to add up, from the key's first row under
    ``order`` to the current one.  A window per key would sort all rows of a key in
    one task.  Here rows are range-partitioned by key and order, so that a hot
    key spreads over many partitions; each partition adds up its own slice, and
    what earlier slices of the same key hold is added from a table with at
    most one row per partition.  Rows that are equal under ``order`` stay together.
    """
    names = list(totals)
    placed = [F.col(c).asc_nulls_first() for c in (*keys, *order)]
    tagged = materialize(df.withColumns(dict(totals)).repartitionByRange(*placed)).withColumn(_PART, F.spark_partition_id())
    slices = tagged.groupBy(_PART, *keys).agg(*[F.sum(name).alias(name) for name in names])
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        F.col(_PART).alias("__of"), *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        *[F.sum(name).over(earlier).alias(f"__before_{name}") for name in names], F.count(F.lit(1)).over(earlier).alias("__slices"),
    ).where("__slices > 0")
    so_far = Window.partitionBy(_PART, *keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({name: F.sum(name).over(so_far) for name in names})
    same = F.col(_PART) == F.col("__of")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"__k{i}"))
    added = {name: F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"__before_{name}"), F.lit(0)) for name in names}
    return local.join(before, same, "left").withColumns(added).select(*df.columns, *names)


def dense_ids(
    df: DataFrame, columns: Sequence[str], name: str, id_type: str = "int"
) -> DataFrame:
    """Gap-free ids 1, 2, ... for the distinct values of ``columns``.

    Values are ordered column by column, ascending with nulls first, so the
    same set of values always gets the same ids.
    """
    distinct = df.select(*columns).distinct()
    order = [F.col(c).asc_nulls_first() for c in columns]
    numbered = number_rows(distinct, order, name)
    return numbered.select(F.col(name).cast(id_type).alias(name), *columns)
