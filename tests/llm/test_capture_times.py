"""Capture times of archived pages, whatever the session's time zone."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from cinelake.llm import archives


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin"])
def test_capture_times_come_back_in_every_time_zone(spark, scratch, zone):
    # Around a night without 2 o'clock and one with it twice, and before 1970.
    seconds = [0, -1, 1711846800 + 1800, 1729990800 + 1800, 1729994400 + 1800, 1540695600]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        captures = spark.createDataFrame([(s, f"http://a.org/{s}", "text") for s in seconds], "page_id long, url string, payload string")
        archive = uuid.uuid4().hex
        archives.write_archives(captures.withColumn("captured_at", F.timestamp_seconds("page_id")), f"{scratch}/w", archive)
        back = archives.read_archives(spark, f"{scratch}/w", archive).select("page_id", F.unix_seconds("captured_at").alias("at"))
        assert sorted((r.page_id, r["at"]) for r in back.collect()) == [(s, s) for s in sorted(seconds)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
