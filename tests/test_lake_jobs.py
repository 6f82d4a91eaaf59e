"""Jobs that write the lake: exact round trips, chunk files, catalog tables, key checks and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from support import data_dir, spark_rows

from cinelake.operators.dedup import latest_per_key
from cinelake.plans import audits, lake_jobs, rentals, stars, trusted, wide
from cinelake.sources.lake import publish, read_run_log
from cinelake.sources.named_files import write_named_files
from cinelake.sources.tables import read_table

DAY = dt.date(2024, 6, 3)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_landing_keeps_every_row_exactly(spark, scratch, scale):
    source = data_dir(scale)
    lake_jobs.land_local_exports(spark, source, scratch, DAY)
    for entity, (table, columns) in lake_jobs.LOCAL_ENTITIES.items():
        landed = lake_jobs.read_landed_titles(spark, scratch, entity, DAY)
        original = read_table(spark, source, table).select(*columns)
        assert landed.columns == list(columns)
        assert spark_rows(landed) == spark_rows(original)


def test_landing_a_day_again_replaces_it_for_readers(spark, scratch):
    source = data_dir("sf0.001")
    lake_jobs.land_local_exports(spark, source, scratch, DAY)
    lake_jobs.land_local_exports(spark, source, scratch, DAY)
    lake_jobs.land_local_exports(spark, source, scratch, DAY + dt.timedelta(days=1))
    counts = {r.entity: r.row_count for r in lake_jobs.landed_counts(spark, scratch, DAY).collect()}
    for entity, count in counts.items():
        day = spark.read.option("header", True).option("sep", "|").csv(f"{scratch}/raw/local/csv/{entity}/2024/06/03")
        both = spark.read.option("recursiveFileLookup", True).option("header", True).option("sep", "|").csv(f"{scratch}/raw/local/csv/{entity}")
        assert (day.count(), both.count()) == (count, 2 * count)
    assert counts == {
        "Movies": read_table(spark, source, "local_movies").count(),
        "Series": read_table(spark, source, "local_series").count(),
    }


def test_chunked_json_files_hold_at_most_100_records_in_id_order(spark, scratch):
    latest = latest_per_key(read_table(spark, data_dir("sf0.01"), "movie_details"), ["id"])
    records = trusted.merge_movie_documents(latest).withColumnRenamed("movie_id", "id")
    path = f"{scratch}/chunks"
    chunk_map = {r.id: r.file_no for r in lake_jobs.write_chunked_json(records, "id", path).collect()}

    files = sorted(glob.glob(f"{path}/*"))
    assert sorted(map(os.path.basename, files)) == sorted(f"movies_{n}.json" for n in set(chunk_map.values()))
    assert len(files) == max(chunk_map.values()) > 1
    seen = []
    for name in files:
        file_no = int(name.rpartition("_")[2].removesuffix(".json"))
        with open(name, encoding="utf-8") as handle:
            docs = json.loads(handle.read())
        ids = [d["id"] for d in docs]
        assert 0 < len(ids) <= 100
        assert ids == sorted(ids)
        assert all(chunk_map[i] == file_no for i in ids)
        seen.append((file_no, ids))
    ordered = [i for _, ids in sorted(seen) for i in ids]
    assert ordered == sorted(chunk_map) == sorted(r.id for r in records.select("id").collect())

    # Writing again takes the folder's place, so any reader of the folder sees every record once.
    lake_jobs.write_chunked_json(records, "id", path)
    back = spark.read.schema(records.schema).option("multiLine", True).json(path)
    assert spark_rows(back) == spark_rows(records)


def test_registered_tables_read_back_with_partitions_and_types(spark):
    source = data_dir("sf0.001")
    report = {r.table_name: r for r in lake_jobs.register_lake_tables(spark, source).collect()}
    movie, series = stars.movie_star_of(spark, source), stars.series_star_of(spark, source)
    expected = {**{n: (movie, stars.MOVIE_STAR_LAYOUT[n]) for n in movie.names},
                **{n: (series, stars.SERIES_STAR_LAYOUT[n]) for n in series.names}}
    assert set(report) == set(expected)
    for name, (star, layout) in expected.items():
        assert report[name].partition_columns == ",".join(layout)
        assert report[name].row_count == star[name].count() > 0
        table = spark.table(f"{lake_jobs.DEFAULT_DATABASE}.{name}")
        assert table.count() == report[name].row_count
        for column in layout:
            assert table.schema[column].dataType == star[name].schema[column].dataType


def _committed(spark, root):
    return sorted((r.table_name, r.path) for r in read_run_log(spark, root).collect())


def test_star_key_check_reads_stored_facts(spark, monkeypatch):
    """Each key of a fact is checked on its own, which would otherwise compute the fact once per key."""
    checked, star_keys = [], lake_jobs.star_keys
    monkeypatch.setattr(lake_jobs, "star_keys", lambda *both: checked.extend(both) or star_keys(*both))
    report = lake_jobs.star_key_check(spark, data_dir("sf0.001"))
    assert [bool(star.fact.inputFiles()) for star in checked] == [True, True]
    assert report.count() == len(lake_jobs.STAR_REFERENCES)


def test_daily_refresh_resumes_after_a_failed_step(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    root = str(tmp_path / "lake")

    def broken(*args, **kwargs):
        raise RuntimeError("simulated failure while building the series wide table")

    monkeypatch.setattr(wide, "build_series_wide", broken)
    with pytest.raises(RuntimeError, match="simulated failure"):
        lake_jobs.daily_refresh(spark, source, root, DAY, database="lake_resume")
    before = _committed(spark, root)
    names = {name for name, _ in before}
    assert "movies_wide" in names and "series_wide" not in names

    monkeypatch.undo()
    resumed = {r.table_name: r.row_count for r in lake_jobs.daily_refresh(
        spark, source, root, DAY, database="lake_resume").collect()}
    after = _committed(spark, root)
    assert set(before) <= set(after)
    assert len({name for name, _ in after}) == len(after)

    again = {r.table_name: r.row_count for r in lake_jobs.daily_refresh(
        spark, source, root, DAY, database="lake_resume").collect()}
    assert _committed(spark, root) == after
    assert again == resumed

    clean_root = str(tmp_path / "clean")
    clean = {r.table_name: r.row_count for r in lake_jobs.daily_refresh(
        spark, source, clean_root, DAY, database="lake_clean").collect()}
    assert resumed == clean
    assert clean["fato_formato_series"] == stars.series_star(spark, source).count()
    assert clean["fato_lucro_filmes"] == stars.movie_star(spark, source).count()


def test_sales_backup_snapshot_keeps_every_line(spark):
    source = data_dir("odd")
    got = lake_jobs.sales_backup_snapshot(spark, source).first()
    lines = read_table(spark, source, "shop_sales")
    assert got.rows == lines.count()
    assert got.files == lines.select(F.count_distinct("batch_file")).first()[0]
    assert os.path.isdir(lake_jobs.source_lake_root(spark, source))


def test_sales_tables_and_text_reports_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake_jobs, "source_lake_root", lambda *_: scratch)
    report = lake_jobs.sales_batch_report(spark, data_dir("odd"))
    texts = spark.read.text(f"{scratch}/jobs/sales/reports", wholetext=True, recursiveFileLookup=True)
    assert texts.count() == report.count() > 0
    lines = spark.read.parquet(f"{data_dir('odd')}/shop_sales.parquet")
    versions = lake_jobs.publish_sales(lines, f"{scratch}/tables", lake_jobs.DEFAULT_RUN_DATE)
    assert sum(v.row_count for v in versions.values() if v) == lines.count()


def test_rental_star_reads_back_through_the_catalog(spark):
    source = data_dir("odd")
    for _ in range(2):
        report = {r.table_name: r for r in lake_jobs.rental_star_publish(spark, source).collect()}
    for name, rows in rentals.star(read_table(spark, source, "car_rentals")).items():
        back = spark.table(f"{lake_jobs.DEFAULT_DATABASE}.{name}")
        assert report[name].row_count == rows.count()
        assert spark_rows(back.select(*rows.columns)) == spark_rows(rows)
        assert {f.name: f.dataType for f in back.schema} == {f.name: f.dataType for f in rows.schema}


def test_named_files_of_a_failed_write_are_removed(spark, scratch):
    rows = [(f"f{i}.txt", f"text {i}") for i in range(40)] + [("empty.txt", None)]
    write_named_files(spark.createDataFrame(rows, "name string, value string").repartition(4), f"{scratch}/out")
    back = {}
    for name in os.listdir(f"{scratch}/out"):
        with open(f"{scratch}/out/{name}", encoding="utf-8") as handle:
            back[name] = handle.read()
    assert back == {name: value or "" for name, value in rows}
    bad = spark.createDataFrame([*rows, ("a/b.txt", "")], "name string, value string").repartition(4)
    for frame, path in ((bad, f"{scratch}/bad"), (spark.createDataFrame(rows, "name string, value string"), f"{scratch}/out")):
        with pytest.raises(Exception):
            write_named_files(frame, path)
    assert os.listdir(scratch) == ["out"] and len(os.listdir(f"{scratch}/out")) == 41


def test_search_results_and_actor_report_are_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(lake_jobs, "source_lake_root", lambda *_: scratch)
    for _ in range(2):
        films = lake_jobs.enrich_search_results(spark, data_dir("sf0.01"))
        ranking = lake_jobs.actor_gross_ranking(spark, data_dir("odd"))
    landed = spark.read.schema(films.schema).option("multiLine", True).json(f"{scratch}/jobs/search/raw/api/json/2024/06/03")
    assert spark_rows(landed) == spark_rows(films) and films.count() > 0
    lines = []
    for name in sorted(glob.glob(f"{scratch}/jobs/actors/reports/gross_ranking/part-*")):
        with open(name, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    assert lines == [r.line or "" for r in ranking.orderBy("position").collect()]


def test_normalized_rental_tables_declare_their_keys(spark, scratch):
    source = read_table(spark, data_dir("odd"), "car_rentals")
    for _ in range(2):
        tables = lake_jobs.publish_normalized_rentals(source, scratch, DAY, "rentals_test")
    for name, rows in rentals.normalized(source).items():
        assert spark_rows(tables[name]) == spark_rows(rows)
        declared = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES rentals_test.{name}").collect()}
        assert declared["primary_key"].split(",") == rentals.TABLE_KEYS[name]


def test_history_of_this_lakes_own_tables(spark, scratch):
    for rows in (1, 2, 3):
        publish(spark.range(rows), scratch, "refined", "t", DAY)
    history = audits.committed_versions(audits.run_log_entries(read_run_log(spark, scratch))).orderBy("committed_at").collect()
    assert [(r.row_count, r.seen_by_readers, r.replaced_at is None) for r in history] == [(1, False, False), (2, False, False), (3, True, True)]


def test_refresh_writes_no_trusted_table_without_rows(spark, scratch):
    rows = spark.createDataFrame([], "id int")
    version, back = lake_jobs._step(spark, scratch, "nothing", DAY, lambda: rows)
    assert (version, back.count(), back.schema) == (None, 0, rows.schema)
    assert read_run_log(spark, scratch).count() == 0 and not os.path.exists(f"{scratch}/trusted")
    version, back = lake_jobs._step(spark, scratch, "nothing", DAY, lambda: rows, zone="refined")
    assert (version.row_count, back.count()) == (0, 0)
