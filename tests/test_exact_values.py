"""Values at the edge of rounding, number parsing and narrow types; sales files that land in parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import data_dir

from cinelake.functions import text_number
from cinelake.plans import actors, apps, rentals
from cinelake.sources.tables import read_table

COLUMNS = ["line_no", "id", "produto", "quantidade", "preco", "data", "batch_file"]


def test_means_keep_all_digits(spark):
    rates = [Decimal("10.00"), Decimal("10.00"), Decimal("10.01")]
    rows = spark.createDataFrame([("SUV", r) for r in rates], "classiCarro string, vlrDiaria decimal(18,2)")
    assert rentals.rate_stats(rows).first().mean_rate == pytest.approx(30.01 / 3, rel=1e-14)
    films = [("a", "F", Decimal(1)), ("b", "G", Decimal(1)), ("c", "H", Decimal(2)), ("d", None, Decimal(99))]
    top = spark.createDataFrame(films, "actor string, top_movie string, gross decimal(10,2)")
    assert tuple(actors.mean_top_gross(top).first()) == (3, pytest.approx(4 / 3, rel=1e-14))


def test_equal_prices_are_not_above_their_mean(spark):
    rows = spark.createDataFrame([(f"app{i}", "Paid", 4.99) for i in range(100)], "app string, type string, price double")
    assert apps.above_mean_price(rows).count() == 0
    dearer = rows.union(spark.createDataFrame([("z", "Paid", 5.0)], rows.schema))
    assert [r.app for r in apps.above_mean_price(dearer).collect()] == ["z"]
    assert apps.above_mean_price(rows.limit(0)).count() == 0


def test_revenue_per_app_is_rounded_once(spark):
    listing = read_table(spark, data_dir("sf0.001"), "app_listings").schema
    row = dict(category="A", reviews="1", type="Paid", last_updated="January 7, 2018")
    made = [row | {"app": f"a{i}", "installs": "1" if i < 1 else "0", "price": "$5.00"} for i in range(1001)]
    made.append(row | {"app": "cheap", "category": "B", "installs": "10", "price": "$4.995"})
    got = apps.category_revenue(spark.createDataFrame([tuple(r.get(f.name) for f in listing) for r in made], listing)).collect()
    assert [(r.category, r.total_revenue, r.revenue_per_app) for r in got] == [("A", Decimal("5.00"), Decimal("0.00"))]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["2005", " 7.5 ", "-1e3", ".5", "NaN", "Infinity", "2005d", "2005f", "", "\\N", None, "1,5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(text_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [2005.0, 7.5, -1000.0, 0.5] + [None] * 8
