"""Reading the raw zone as it lies there: mixed JSON folders and untidy CSV exports.

Files that cannot be read as what they claim to be are kept apart with their
text or name, so that they can be mended and landed again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators.lineage import stage

#: The dataset of files that hold no readable JSON.
MALFORMED = "malformed"
#: Holds the text of a line that does not fit its columns.
MALFORMED_LINE = "malformed_line"
_LINE_FILE = "malformed_line_file"


def read_mixed_folder(spark: SparkSession, root: str, dataset_of: Callable[[Column], Column]) -> DataFrame:
    """Reads every JSON file below ``root`` once, whatever it holds.

    ``dataset_of`` names a file's dataset from its file name.  Columns:
    ``source_file``, ``dataset`` and ``record``, a variant.  A file holds an
    array of records or a single one; each gives a row.  A file that is no JSON
    gives one row without a record, in the dataset :data:`MALFORMED`.  Files
    are read whole, so each should hold a bounded number of records.

    The rows are staged by dataset: :func:`records` then reads only its own.
    """
    files = (
        spark.read.option("multiLine", True).option("recursiveFileLookup", True).option("singleVariantColumn", "document").json(root)
        .select("document", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_name").alias("name"))
    )
    document = F.col("document")
    listed = F.coalesce(F.try_variant_get(document, "$", "array<variant>"), F.array(document))
    rows = files.select(
        "source_file", F.when(document.isNull(), MALFORMED).otherwise(dataset_of(F.col("name"))).alias("dataset"), F.explode(listed).alias("record")
    )
    return stage(rows, partition_by=["dataset"])


def records(mixed: DataFrame, dataset: str, schema: T.StructType) -> DataFrame:
    """The records of one dataset with the columns of ``schema``.

    Fields that a record lacks, or that do not fit their type, are null;
    ``source_file`` is the file that the record came from.
    """
    fields = [
        F.col("source_file") if field.name == "source_file"
        else F.try_variant_get("record", f"$.{field.name}", field.dataType.simpleString()).alias(field.name)
        for field in schema.fields
    ]
    return mixed.where(F.col("dataset") == dataset).select(*fields)


def read_untidy_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str = ",", null_value: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows of delimited text with a header, and the lines that do not fit the schema.

    Lines may end in LF, CR LF or CR alone, a UTF-8 byte-order mark is skipped,
    quoted fields may hold the separator and doubled quotes, and spaces around
    values are kept.  A line with too few or too many fields is malformed; it
    comes in the second table, whole, as ``malformed_line`` with its ``source_file``.
    """
    reader = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(MALFORMED_LINE, T.StringType())]))
        .option("columnNameOfCorruptRecord", MALFORMED_LINE).option("mode", "PERMISSIVE").option("sep", sep).option("header", True)
        .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    lines = reader.csv(paths if isinstance(paths, str) else list(paths)).withColumn(_LINE_FILE, F.col("_metadata.file_path"))
    # Parsed once for both tables.
    parsed = stage(lines)
    broken = F.col(MALFORMED_LINE).isNotNull()
    return parsed.where(~broken).select(*schema.names), parsed.where(broken).select(MALFORMED_LINE, F.col(_LINE_FILE).alias("source_file"))
