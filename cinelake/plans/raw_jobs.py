"""Trusted tables straight from a mixed folder of landed JSON files, which is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.quality import union_all
from cinelake.plans.search import dataset_of
from cinelake.plans.trusted import genre_lookup, merge_series_documents
from cinelake.sources.files import GENRE_DOCUMENT_SCHEMA, SERIES_DETAILS_SCHEMA, SERIES_IDS_SCHEMA
from cinelake.sources.raw_zone import read_mixed_folder, records


def series_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The trusted series table from the landed detail and external-id files below ``root``."""
    mixed = read_mixed_folder(spark, root, dataset_of)
    return merge_series_documents(records(mixed, "series", SERIES_DETAILS_SCHEMA), records(mixed, "series_external_ids", SERIES_IDS_SCHEMA))


def genres_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The genre lookup from the landed film and series genre documents below ``root``."""
    mixed = read_mixed_folder(spark, root, dataset_of)
    return genre_lookup(union_all([records(mixed, name, GENRE_DOCUMENT_SCHEMA) for name in ("movie_genres", "series_genres")]))
