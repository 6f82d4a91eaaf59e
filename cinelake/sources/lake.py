"""Versioned outputs and the run log that makes lake jobs restartable.

A job never writes into a folder that readers may have open.  Each output is written to a fresh
folder ``<root>/<zone>/<table>/<yyyy>/<MM>/<dd>/run-<random>``; once the write has
committed, one row stamped with the commit time is appended to the run log
``<root>/_run_log``.  The newest logged folder of a table is its current version, so a reader sees either the
old or the new version, never a half-written one; a run that stopped midway
left no log row and its step simply runs again.  Folders whose names start with
an underscore are skipped by Spark's file listing, so the log never shows up in
a read of the lake's data folders.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cinelake.operators.lineage import checkpoint_dir
from cinelake.sources.folders import beside, put_in_place
from cinelake.sources.sinks import partition_values, write_dataset

RUN_LOG_SCHEMA = (
    "table_name string, as_of date, committed_at timestamp, path string, fmt string, "
    "partition_columns string, row_count bigint, schema_json string"
)

LAKE_ROOT_CONF = "cinelake.lake.root"


@dataclass(frozen=True)
class Version:
    """A committed output: where it is and how many rows it holds."""

    table_name: str
    as_of: dt.date
    path: str
    fmt: str
    partition_columns: tuple[str, ...]
    row_count: int
    schema_json: str | None = None
    #: Partitions taken over from an earlier version: value of the one partition column -> folder.
    carried_partitions: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType | None:
        """The schema the version was written with, partition columns at their written types."""
        return T.StructType.fromJson(json.loads(self.schema_json)) if self.schema_json else None


def lake_root(spark: SparkSession) -> str:
    """The lake root of this session.

    ``cinelake.lake.root`` when set, else a ``cinelake`` folder inside the
    shared checkpoint folder named by ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder")
    return shared.rstrip("/") + "/cinelake"


def run_log_path(root: str) -> str:
    return f"{root}/_run_log"


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """All committed outputs under ``root``; empty before the first commit."""
    try:
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)


def current_version(
    spark: SparkSession, root: str, table_name: str, as_of: dt.date | None = None
) -> Version | None:
    """The newest committed version of ``table_name`` (for ``as_of`` when given)."""
    log = read_run_log(spark, root).where(F.col("table_name") == table_name)
    if as_of is not None:
        log = log.where(F.col("as_of") == F.lit(as_of))
    row = log.orderBy(F.col("as_of").desc(), F.col("committed_at").desc()).first()
    if row is None:
        return None
    parts = tuple(p for p in (row["partition_columns"] or "").split(",") if p)
    return Version(
        row["table_name"], row["as_of"], row["path"], row["fmt"], parts, row["row_count"], row["schema_json"]
    )


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The rows of a committed Parquet version, read with the schema it was written with."""
    reader = spark.read.option("basePath", version.path)
    if version.schema is not None:
        reader = reader.schema(version.schema)
    return partition_values(reader.format(version.fmt).load(version.path), version.partition_columns)


def publish(
    df: DataFrame,
    root: str,
    zone: str,
    table_name: str,
    as_of: dt.date,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    folder: str | None = None,
    skip_empty: bool = True,
    replace_day: bool = False,
) -> Version | None:
    """Writes ``df`` as a new version of ``table_name`` and commits it to the run log.

    Versions lie in folders of their own below the day's folder.  With
    ``replace_day`` the day's folder itself holds the files, for readers who
    open it by its path, and a later run of the day takes its place.

    Returns ``None`` and writes nothing when ``df`` is empty and ``skip_empty``
    is set.  The row count is observed during the write, without a second pass.
    """
    spark = df.sparkSession
    if skip_empty and df.isEmpty():
        return None
    run = uuid.uuid4().hex[:12]
    base = folder or f"{root}/{zone}/{table_name}"
    # A fresh folder per run keeps a retry clear of folders left by a write that failed.
    day = f"{base}/{as_of:%Y/%m/%d}"
    path = day if replace_day else f"{day}/run-{run}"
    written = beside(path) if replace_day else path
    observation = Observation(f"rows_{table_name}_{run}")
    write_dataset(df.observe(observation, F.count(F.lit(1)).alias("rows")), written, fmt, partition_by, options)
    if replace_day:
        put_in_place(spark, written, path)
    rows = int(observation.get["rows"])
    schema_json = df.schema.json()
    entry = spark.createDataFrame(
        [(table_name, as_of, path, fmt, ",".join(partition_by), rows, schema_json)],
        "table_name string, as_of date, path string, fmt string, partition_columns string, row_count bigint, "
        "schema_json string",
    )
    entry.select(
        "table_name", "as_of", F.current_timestamp().alias("committed_at"), "path", "fmt", "partition_columns",
        "row_count", "schema_json",
    ).coalesce(1).write.mode("append").parquet(run_log_path(root))
    return Version(table_name, as_of, path, fmt, tuple(partition_by), rows, schema_json)
