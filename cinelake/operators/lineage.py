"""Materialization points that cut a plan's lineage.

Some operators read the same intermediate result twice and need both reads
to see identical partitions (for example, numbering rows by partition offsets).
They materialize it with a reliable checkpoint in the folder the cluster names
in ``spark.checkpoint.dir``, which survives the loss of an executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# A Parquet row group is held in memory by the task that writes or reads it.  By default its size
# is looked at only after 100 rows, which is too late where a row holds thousands of documents.
_ROW_GROUPS = {
    "parquet.block.size": str(32 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.page.size.row.check.min": "1",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's checkpoint folder and reads it back.

    The result keeps the partitioning and per-partition row order of ``df``.
    """
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return df.checkpoint(eager=True)


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` as Parquet into a new folder of the shared checkpoint folder and reads it back.

    Unlike :func:`materialize` the result is compressed and read by column, but
    keeps neither partitioning nor order.  Rows may be large: tasks hold a
    bounded number of bytes at a time, however many rows they have.  The folder
    is removed when the session's Spark context ends.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    folder = f"{root.rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.options(**_ROW_GROUPS).partitionBy(*partition_by).parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
