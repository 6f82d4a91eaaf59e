"""Writers for the lake's file formats.

Writers never delete: each call writes a folder that did not exist before.
Which folder is current is decided by the run log (see ``cinelake.sources.lake``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.named_files import write_named_files

#: Stands for an empty text in the name of a partition folder, where Spark would read null.
EMPTY_PARTITION = "__empty__"


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> None:
    """Writes ``df`` into the new folder ``path``; fails if the folder already exists.

    Partitioned writes first rebalance on the partition columns so each task
    writes few partition folders and no task receives a whole hot partition.
    Empty text in a partition column is written as :data:`EMPTY_PARTITION`;
    :func:`partition_values` gives it back.
    """
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c) == "", EMPTY_PARTITION).otherwise(F.col(c)) for c in texts}) if texts else df
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` as it was before :func:`write_dataset` named its partition folders."""
    texts = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_PARTITION, "").otherwise(F.col(c)) for c in texts}) if texts else df


def json_array_chunks(df: DataFrame, chunk: str, order: Sequence[Column]) -> DataFrame:
    """One row per chunk: the chunk's records as one JSON array text, in ``order``.

    A chunk must hold a bounded number of records (the callers' chunks hold at
    most 100), because its records are gathered into one value.
    """
    record_cols = [c for c in df.columns if c != chunk]
    keyed = df.select(
        F.col(chunk),
        F.struct(*[o for o in order]).alias("__key"),
        F.to_json(F.struct(*record_cols)).alias("__doc"),
    )
    grouped = keyed.groupBy(chunk).agg(
        F.array_sort(F.collect_list(F.struct("__key", "__doc"))).alias("__items")
    )
    body = F.concat_ws(",", F.transform("__items", lambda x: x["__doc"]))
    return grouped.select(chunk, F.concat(F.lit("["), body, F.lit("]")).alias("value"))


def write_json_files(df: DataFrame, path: str, chunk: str, order: Sequence[Column], prefix: str) -> None:
    """Writes one JSON array file ``<prefix>_<chunk>.json`` per value of ``chunk`` into the new folder ``path``."""
    name = F.concat(F.lit(f"{prefix}_"), F.col(chunk).cast("string"), F.lit(".json"))
    write_named_files(json_array_chunks(df, chunk, order).select(name.alias("name"), "value"), path)


def write_json_arrays(df: DataFrame, path: str, chunk: str, order: Sequence[Column]) -> None:
    """Writes one JSON array file per value of ``chunk`` under ``path/<chunk>=<value>/``."""
    arrays = json_array_chunks(df, chunk, order)
    arrays.repartition(chunk).write.mode("errorifexists").partitionBy(chunk).text(path)


def write_lines(df: DataFrame, path: str, line: str, order: Sequence[Column]) -> None:
    """Writes one text line per row, part files following ``order`` from first to last."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select(line).write.mode("errorifexists").text(path)
