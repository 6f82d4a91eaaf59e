"""Keeping one row per key.

All variants filter on ``row_number() == 1`` over a window partitioned by the
key.  Spark turns that filter into a window group limit that also runs before
the shuffle, so each map task forwards at most one row per key it holds and a
key with a huge number of rows is reduced where it sits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def best_per_key(df: DataFrame, keys: Sequence[str], priority: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``priority`` (a list of sort orders).

    Give ``priority`` a final tie-break that makes the choice unique when the
    result must not depend on the order in which rows arrive.
    """
    window = Window.partitionBy(*keys).orderBy(*priority)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], stamp: str = "landed_at") -> DataFrame:
    """The most recently landed record of each key.

    Records sharing a key and stamp are copies of one record, so whichever of
    them is kept carries the same values.
    """
    return best_per_key(df, keys, [F.col(stamp).desc_nulls_last()])
