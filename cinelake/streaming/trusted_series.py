"""Streaming upkeep of the trusted series table as detail and external-id files land.

Both kinds of file feed one stream.  Its state holds, per series, the newest
detail record and the newest external-id record, however far apart they land.
A series enters the table once it has both, and again when either changes.
State and processed files lie in the stream's checkpoint, so a restart goes on
where the last run stopped.  Records that land late and are older than the one
held change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans.trusted import series_fields
from cinelake.sources.files import SERIES_DETAILS_SCHEMA, SERIES_IDS_SCHEMA
from cinelake.streaming import keyed_table


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_by_core(spark: SparkSession) -> None:
    """Makes the session list many folders or files in at most one task per core.

    A run lists its landing folders several times.  Spark's default is a task
    for each folder, and starting the task costs far more than the listing.
    A lower number set by the caller stays.
    """
    spark.conf.set(_LISTING_TASKS, min(int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism))


def _landed(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).json(folder)


def newest_pairs(details: DataFrame, external_ids: DataFrame) -> DataFrame:
    """Per series id the newest detail record and the newest external-id record, for series that have both."""
    record = lambda df: F.struct(*[F.col(c) for c in df.columns if c != "id"])
    sides = [details.select("id", record(details).alias("details")), external_ids.select("id", record(external_ids).alias("ids"))]
    every = sides[0].unionByName(sides[1], allowMissingColumns=True).where("id IS NOT NULL")
    newest = lambda side: F.max_by(side, F.col(f"{side}.landed_at")).alias(side)
    return every.groupBy("id").agg(newest("details"), newest("ids")).where("details IS NOT NULL AND ids IS NOT NULL")


def _table_columns() -> list[Column]:
    return series_fields(F.col("id"), F.col("ids.imdb_id"), lambda name: F.col(f"details.{name}"))


def start(
    spark: SparkSession, details_dir: str, ids_dir: str, table_dir: str, checkpoint_location: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream from both landing folders into the table ``table_dir``.

    With ``available_now`` it processes every file present and stops, which
    suits a scheduled run; otherwise it keeps watching the folders.
    """
    _list_by_core(spark)
    details = _landed(spark, details_dir, SERIES_DETAILS_SCHEMA, max_files_per_trigger)
    external_ids = _landed(spark, ids_dir, SERIES_IDS_SCHEMA, max_files_per_trigger)
    changed = newest_pairs(details, external_ids).select(*_table_columns())
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda batch, number: keyed_table.append(batch, table_dir, number, "serie_id")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def trusted_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trusted series table as of the last complete batch."""
    empty = lambda schema: spark.createDataFrame([], schema)
    schema = newest_pairs(empty(SERIES_DETAILS_SCHEMA), empty(SERIES_IDS_SCHEMA)).select(*_table_columns()).schema
    return keyed_table.read(spark, table_dir, schema, "serie_id")
