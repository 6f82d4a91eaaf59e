"""File streams: results equal the batch computation over everything landed, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from cinelake.plans.trusted import merge_movie_documents
from cinelake.streaming import  trusted_series


def _film(id_, landed_at, revenue, title="T"):
    """A made-up landed film record for the tests."""
    return {
        "id": id_, "imdb_id": f"tt{id_:010d}", "title": f"{title}{id_}", "original_title": f"{title}{id_}",
        "release_date": "2010-05-01", "genres": [{"id": 14, "name": "Fantasy"}], "budget": 10,
        "revenue": revenue, "popularity": 1.5, "vote_average": 7.0, "vote_count": 3, "adult": False,
        "source_file": "movies_1.json", "landed_at": landed_at,
    }


def _land(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        json.dump(records, handle)


def _changes(path):
    return sorted(d for d in os.listdir(path) if d.startswith("batch-"))


def _series(id_, landed_at, name):
    """A made-up landed series record for the tests."""
    return {
        "id": id_, "name": name, "original_name": name, "origin_country": ["BR", " PT"], "languages": [], "original_language": "pt",
        "genres": [{"id": 1, "name": "Drama"}], "first_air_date": "2001-02-03", "last_air_date": "", "episode_run_time": [50, 40],
        "number_of_episodes": 9, "number_of_seasons": 1, "popularity": 2.5, "vote_average": 7.5, "vote_count": 4, "status": "Ended",
        "landed_at": landed_at,
    }


def test_series_stream_lists_many_folders_in_few_tasks(spark, scratch):
    folders = [f"{scratch}/{name}" for name in ("details", "ids", "table", "checkpoint")]
    many = 4 * spark.sparkContext.defaultParallelism + 40
    for number in range(many):
        _land(f"{folders[0]}/{number}", "series.json", [_series(number, "2024-06-01T10:00:00", f"name {number}")])
    _land(folders[1], "ids.json", [{"id": n, "imdb_id": f"tt{n}", "landed_at": "2024-06-01T10:00:00"} for n in range(many)])
    query = trusted_series.start(spark, *folders)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < many
    assert trusted_series.trusted_table(spark, folders[2]).count() == many


def test_series_stream_keeps_a_lower_number_of_listing_tasks(spark, scratch):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        _land(f"{scratch}/details", "series.json", [_series(1, "2024-06-01T10:00:00", "one")])
        _land(f"{scratch}/ids", "ids.json", [{"id": None, "imdb_id": "tt0", "landed_at": None}, {"id": 1, "imdb_id": None, "landed_at": None}])
        trusted_series.start(spark, *[f"{scratch}/{folder}" for folder in ("details", "ids", "table", "checkpoint")]).awaitTermination()
        assert spark.conf.get(name) == "1"
    finally:
        spark.conf.set(name, before)
