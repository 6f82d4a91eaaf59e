"""Join helpers.

Lookup joins carry no broadcast hint: Spark broadcasts a side only while its
estimated size (from file statistics) or, under adaptive execution, its
measured shuffle size is below ``spark.sql.autoBroadcastJoinThreshold``, and
shuffles both sides otherwise.  That keeps the choice tied to a checked size
as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer(primary: DataFrame, secondary: DataFrame, primary_key: str, secondary_key: str) -> DataFrame:
    """Full outer join of two sources of one entity; callers coalesce field by field.

    A filter on primary-only columns after this join lets Spark narrow it to a
    left outer join by itself.
    """
    p, s = primary.alias("a"), secondary.alias("l")
    return p.join(s, F.col(f"a.{primary_key}") == F.col(f"l.{secondary_key}"), "full_outer")
