"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, source_dir) and returns all that it keeps of
``docs``; :func:`run` writes a stage's result as Parquet and gives it to the
next.  ``source_dir`` also holds the labels and the benchmark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import decontamination, mixture, pseudonyms, quality, simhash
from cinelake.operators.lineage import checkpoint_dir
from cinelake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that the quality model, fitted on the labelled ones here, rejects."""
    labels = read_table(spark, source_dir, "labels")
    model = quality.fit(docs, labels.filter(~quality.held_out("doc_id")))
    return docs.filter(quality.score("text", model) >= quality.GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group; repeated rows stay once."""
    marked = _marked(docs)
    groups = simhash.near_duplicate_groups(marked, "_row")
    firsts = groups.filter(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return marked.join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    marked = _marked(docs)
    found = decontamination.benchmark_matches(marked, read_table(spark, source_dir, "benchmark"), id_column="_row")
    return marked.join(found.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents into blocks and mixes the sources to their target weights."""
    return mixture.mixed_blocks(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents; results stay in a new folder under the checkpoint folder."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _marked(docs: DataFrame) -> DataFrame:
    """Adds a key that orders by id and tells rows with equal or missing ids apart."""
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("content")))
