"""The reusable operators against brute-force Python versions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cinelake.operators.aggregate import attach_group_count, collapse_rare, exact_median, profile_missing
from cinelake.operators.dedup import best_per_key, latest_per_key
from cinelake.operators.lineage import stage
from cinelake.operators.ranking import dense_ids, number_rows, running_totals, top_k, top_n_per_group
from cinelake.plans.rentals import double_bookings


def test_number_rows_matches_python_enumeration(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 40), i) for i in range(500)] + [(None, 500), (None, 501)]
    df = spark.createDataFrame(rows, "v int, tag int")
    got = number_rows(df, [F.col("v").asc_nulls_first(), F.col("tag").asc()], "n", partitions=6).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    want = {(v, tag): n for n, (v, tag) in enumerate(ordered, start=1)}
    assert {(r.v, r.tag): r.n for r in got} == want
    assert sorted(r.n for r in got) == list(range(1, len(rows) + 1))


def test_number_rows_with_adaptive_partitions_over_many_rows(spark):
    df = spark.range(0, 200_000, 1, 16).select((F.col("id") * 7919 % 200_000).alias("v"))
    got = number_rows(df, [F.col("v").desc()], "n")
    assert got.where(F.col("n") != F.lit(200_000) - F.col("v")).count() == 0
    assert got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 200_000, 200_000)


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert number_rows(df, [F.col("v").asc()]).count() == 0


def test_dense_ids_are_gap_free_in_value_order_with_nulls_first(spark):
    df = spark.createDataFrame(
        [("pt", 1), ("en", 2), ("en", 3), (None, 4), ("ja", 5), ("pt", 6)], "lang string, x int"
    )
    got = {r.lang: r.id for r in dense_ids(df, ["lang"], "id").collect()}
    assert got == {None: 1, "en": 2, "ja": 3, "pt": 4}


def test_dense_ids_over_several_columns(spark):
    df = spark.createDataFrame([(1, 10), (1, 2), (None, 5), (1, 10), (2, None)], "a int, b int")
    got = sorted((r.id, r.a, r.b) for r in dense_ids(df, ["a", "b"], "id").collect())
    assert got == [(1, None, 5), (2, 1, 2), (3, 1, 10), (4, 2, None)]


def test_top_k_numbers_rows_and_returns_all_when_short(spark):
    df = spark.createDataFrame([(3, "c"), (9, "a"), (9, "b"), (1, "d")], "v int, k string")
    order = [F.col("v").desc(), F.col("k").asc()]
    assert [(r.position, r.k) for r in top_k(df, order, 3).orderBy("position").collect()] == [
        (1, "a"), (2, "b"), (3, "c")
    ]
    assert top_k(df, order, 10).count() == 4


def test_top_n_per_group_keeps_first_rows_of_every_group(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", 5), ("cold", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r.g, r.v, r.pos) for r in top_n_per_group(df, ["g"], [F.col("v").asc()], 2, "pos").collect())
    assert got == [("cold", 1, 1), ("cold", 5, 2), ("hot", 0, 1), ("hot", 1, 2)]


def test_best_and_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, 10, "old"), (1, 20, "new"), (2, 5, "only"), (3, None, "undated"), (3, 1, "dated")],
        "id int, landed_at int, v string",
    )
    assert {r.id: r.v for r in latest_per_key(df, ["id"]).collect()} == {1: "new", 2: "only", 3: "dated"}
    best = best_per_key(df, ["id"], [F.col("v").asc()])
    assert {r.id: r.v for r in best.collect()} == {1: "new", 2: "only", 3: "dated"}


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 20))) for _ in range(999)]
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0), ("one", 7.5), ("one", None)]
    rows += [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups: dict[str, list[float]] = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_collapse_rare_merges_small_shares_and_keeps_totals(spark):
    rows = [("A",)] * 60 + [("B",)] * 38 + [("C",)] + [("D",)]
    df = spark.createDataFrame(rows, "k string")
    got = {r.k: (r.n, round(r.share, 6)) for r in collapse_rare(df, "k", "n", 2.0, "Other").collect()}
    assert got == {"A": (60, 60.0), "B": (38, 38.0), "Other": (2, 2.0)}


def test_profile_missing_counts_text_markers_only_for_text(spark):
    df = spark.createDataFrame([("a", 1), ("", None), ("\\N", 2), (None, 3)], "t string, n int")
    row = profile_missing(df, [("t", "t_missing"), ("n", "n_missing")]).first()
    assert (row.total_records, row.t_missing, row.n_missing) == (4, 3, 1)


def test_attach_group_count_counts_every_key_including_null(spark):
    rows = [("hot", 1)] * 50 + [("a", 2), ("a", 3), (None, 4), (None, 5), (None, 6)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = attach_group_count(df, ["k"], "n")
    assert got.columns == ["k", "v", "n"]
    assert sorted((r.k or "", r.v, r.n) for r in got.collect()) == sorted(
        (k or "", v, sum(1 for x, _ in rows if x == k)) for k, v in rows
    )


def test_running_totals_add_up_over_many_partitions(spark, monkeypatch):
    """One key holds most rows, among others and nulls; small partitions split it."""
    rows = [("hot", i * 7 % 1000, 1 + i % 3) for i in range(3000)] + [("a", 1, 5), ("a", None, 6), (None, 2, 7), (None, 3, None)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    monkeypatch.setattr(type(df), "repartitionByRange", lambda self, *c, f=type(df).repartitionByRange: f(self, 13, *c))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_totals(df, ["k"], ["o"], {"total": F.col("v")}).groupBy("k", "o").agg(F.max("total").alias("t")).collect()
        medians = {r.k: r["median"] for r in exact_median(df, ["k"], "o").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    low = lambda o: -1 if o is None else o
    for row in found:
        assert row.t == sum(v or 0 for k, o, v in rows if k == row.k and low(o) <= low(row.o))
    assert medians == {"hot": 499.5, "a": 1.0, None: 2.5}


def test_double_bookings_skip_missing_cars(spark):
    """Made-up rentals: two without a car at the same time, and a car with overlapping ones."""
    day = dt.date(2024, 1, 1)
    rows = [(i, car, day, f"{hour}:00", 1, day, f"{hour + 3}:00") for i, (car, hour) in enumerate([(None, 8), (None, 9), (5, 8), (5, 9), (5, 12), (5, 14)])]
    rentals = spark.createDataFrame(rows, "idLocacao long, idCarro long, dataLocacao date, horaLocacao string, qtdDiaria int, dataEntrega date, horaEntrega string")
    assert {r.idLocacao: r.conflitos for r in double_bookings(rentals).collect()} == {2: 1, 3: 1, 4: 1, 5: 1}


def test_staged_large_rows_are_held_a_few_at_a_time(spark):
    def large(batches):
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pydict({"id": [number], "value": [random.Random(number).randbytes(2 << 20)]})

    staged = stage(spark.range(0, 60, 1, 1).mapInArrow(large, "id long, value binary"))
    (path,) = staged.inputFiles()
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 48 << 20
    assert staged.agg(F.count("*"), F.sum("id"), F.min(F.length("value"))).first() == (60, 1770, 2 << 20)
