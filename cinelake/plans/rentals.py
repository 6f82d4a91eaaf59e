"""Car rentals: normalization of the wide rental table and a dimensional star.

Each entity table keeps, per key, the attributes of the rental with the highest
rental id, taken together as one row.  The per-key choice is a window limit
that also runs before the shuffle, so a customer or car with very many rentals
is reduced where its rows sit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import sha1_hex
from cinelake.operators.aggregate import exact_mean, exact_median
from cinelake.operators.dedup import best_per_key
from cinelake.operators.quality import key_violations, labelled, orphan_rows, union_all
from cinelake.operators.ranking import running_totals
from cinelake.sources.tables import read_table

CUSTOMER = ["idCliente", "nomeCliente", "cidadeCliente", "estadoCliente", "paisCliente"]
SELLER = ["idVendedor", "nomeVendedor", "sexoVendedor", "estadoVendedor"]
FUEL = ["idcombustivel", "tipoCombustivel"]
CAR = ["idCarro", "classiCarro", "marcaCarro", "modeloCarro", "anoCarro", "idcombustivel"]
BOOKING = [
    "idLocacao", "idCliente", "idCarro", "idVendedor", "dataLocacao", "horaLocacao",
    "qtdDiaria", "vlrDiaria", "dataEntrega", "horaEntrega",
]


def _latest_attributes(rentals: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    present = rentals.where(F.col(keys[0]).isNotNull())
    for key in keys[1:]:
        present = present.where(F.col(key).isNotNull())
    chosen = best_per_key(present.select("idLocacao", *columns), keys, [F.col("idLocacao").desc()])
    return chosen.select(*columns)


def customers(rentals: DataFrame) -> DataFrame:
    return _latest_attributes(rentals, ["idCliente"], CUSTOMER)


def sellers(rentals: DataFrame) -> DataFrame:
    """Sellers, with the sex code stored as decimal text."""
    table = _latest_attributes(rentals, ["idVendedor"], SELLER)
    return table.withColumn("sexoVendedor", F.col("sexoVendedor").cast("string"))


def fuels(rentals: DataFrame) -> DataFrame:
    return _latest_attributes(rentals, ["idcombustivel"], FUEL)


def cars(rentals: DataFrame) -> DataFrame:
    return _latest_attributes(rentals, ["idCarro"], CAR)


def odometer(rentals: DataFrame) -> DataFrame:
    """One reading per car and return date, from the rental with the highest id."""
    return _latest_attributes(rentals, ["idCarro", "dataEntrega"], ["idCarro", "dataEntrega", "kmCarro"])


def bookings(rentals: DataFrame) -> DataFrame:
    return rentals.select(*BOOKING)


def normalized(rentals: DataFrame) -> dict[str, DataFrame]:
    """The normalized tables by name."""
    return {
        "rental_customers": customers(rentals),
        "rental_sellers": sellers(rentals),
        "rental_fuels": fuels(rentals),
        "rental_cars": cars(rentals),
        "rental_bookings": bookings(rentals),
        "rental_odometer": odometer(rentals),
    }


# Primary key of each normalized table.
TABLE_KEYS = {
    "rental_customers": ["idCliente"],
    "rental_sellers": ["idVendedor"],
    "rental_fuels": ["idcombustivel"],
    "rental_cars": ["idCarro"],
    "rental_bookings": ["idLocacao"],
    "rental_odometer": ["idCarro", "dataEntrega"],
}

# (child table, reference column, parent table, parent key) of each foreign key.
FOREIGN_KEYS = [
    ("rental_bookings", "idCliente", "rental_customers", "idCliente"),
    ("rental_bookings", "idCarro", "rental_cars", "idCarro"),
    ("rental_bookings", "idVendedor", "rental_sellers", "idVendedor"),
    ("rental_cars", "idcombustivel", "rental_fuels", "idcombustivel"),
]


def key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null keys, duplicate keys and orphan references of the normalized tables."""
    checks = []
    for name, keys in TABLE_KEYS.items():
        checks.append(key_violations(tables[name], keys).withColumn("table_name", F.lit(name)))
    for child, ref, parent, key in FOREIGN_KEYS:
        orphans = orphan_rows(tables[child], ref, tables[parent], key)
        checks.append(labelled(orphans, table_name=child, check_name=f"orphan_{ref}"))
    return union_all(checks).select("table_name", "check_name", F.col("violations").cast("bigint"))


def car_dimension(tables: dict[str, DataFrame], latest: bool = False) -> DataFrame:
    """One row per car and odometer reading, with the car's attributes and fuel type."""
    readings = tables["rental_odometer"]
    if latest:
        readings = best_per_key(readings, ["idCarro"], [F.col("dataEntrega").desc()])
    joined = tables["rental_cars"].join(readings, "idCarro").join(tables["rental_fuels"], "idcombustivel", "left")
    return joined.select(
        "idCarro", "dataEntrega", "classiCarro", "marcaCarro", "modeloCarro", "anoCarro",
        "idcombustivel", "tipoCombustivel", "kmCarro",
    ).distinct()


def time_dimension(rentals: DataFrame) -> DataFrame:
    """Pickup and return events of every rental with day, month and year parts."""
    events = rentals.select(
        "idLocacao",
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("event"), F.col("dataLocacao").alias("data"), F.col("horaLocacao").alias("hora")),
                F.struct(F.lit("return").alias("event"), F.col("dataEntrega").alias("data"), F.col("horaEntrega").alias("hora")),
            )
        ),
    )
    return events.select(
        "idLocacao", "event", "data", "hora",
        F.dayofmonth("data").alias("dia"), F.month("data").alias("mes"), F.year("data").alias("ano"),
    )


def fact(rentals: DataFrame) -> DataFrame:
    return rentals.select(
        "idLocacao", "idCliente", "idCarro", "idVendedor", "qtdDiaria", "vlrDiaria",
        (F.col("qtdDiaria").cast("decimal(10,0)") * F.col("vlrDiaria")).cast("decimal(29,2)").alias("valor_total"),
    )


#: Tables of the rental star: primary key and partition columns.  Rental days take few values at any size.
STAR_TABLES = {
    "fato_locacao": (["idLocacao"], ["qtdDiaria"]),
    "dim_cliente": (["idCliente"], []),
    "dim_vendedor": (["idVendedor"], []),
    "dim_carro": (["idCarro", "dataEntrega"], []),
    "dim_tempo_locacao": (["idLocacao"], []),
    "dim_tempo_entrega": (["idLocacao"], []),
}


def star(rentals: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table in :data:`STAR_TABLES`."""
    tables, times = normalized(rentals), time_dimension(rentals)
    return {
        "fato_locacao": fact(rentals),
        "dim_cliente": tables["rental_customers"],
        "dim_vendedor": tables["rental_sellers"],
        "dim_carro": car_dimension(tables),
        "dim_tempo_locacao": times.where("event = 'pickup'"),
        "dim_tempo_entrega": times.where("event = 'return'"),
    }


def masked(rentals: DataFrame) -> DataFrame:
    """Rentals with people, places and ids replaced by SHA-1 hashes that still join."""
    return rentals.select(
        "idLocacao",
        sha1_hex(F.col("idCliente")).alias("idCliente"),
        sha1_hex(F.col("nomeCliente")).alias("nomeCliente"),
        sha1_hex(F.col("cidadeCliente")).alias("cidadeCliente"),
        sha1_hex(F.col("idCarro")).alias("idCarro"),
        sha1_hex(F.col("idVendedor")).alias("idVendedor"),
        sha1_hex(F.col("nomeVendedor")).alias("nomeVendedor"),
        "vlrDiaria",
        "qtdDiaria",
        "dataLocacao",
    )


def rate_stats(rentals: DataFrame) -> DataFrame:
    """Per car class: rentals, minimum, maximum, mean and exact median daily rate."""
    basic = rentals.groupBy("classiCarro").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.min("vlrDiaria").alias("min_rate"),
        F.max("vlrDiaria").alias("max_rate"),
        exact_mean("vlrDiaria").alias("mean_rate"),
    )
    median = exact_median(rentals, ["classiCarro"], "vlrDiaria", "median_rate")
    return basic.join(median, basic["classiCarro"].eqNullSafe(median["classiCarro"]), "left").select(
        basic["classiCarro"], "rentals", "min_rate", "max_rate", "mean_rate", "median_rate"
    )


def _at(day: str, time: str) -> Column:
    """A date and a time of day written as H:mm, as one timestamp."""
    part = lambda n: F.split_part(F.col(time), F.lit(":"), F.lit(n)).try_cast("int")
    return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), part(1), part(2))


def double_bookings(rentals: DataFrame) -> DataFrame:
    """Rentals during which the same car was also out on another one, with the number of those.

    A missing return time means the end of the day, a missing return date the
    booked days.  Those that start before a rental ends, less those that have
    ended when it starts, share time with it; so running counts over a car's
    pickups and returns suffice, and no pairs are made.  Rentals without a car
    id overlap nothing.
    """
    start = _at("dataLocacao", "horaLocacao")
    end = F.when(F.col("dataEntrega").isNull(), start + F.make_dt_interval(F.col("qtdDiaria"))).otherwise(
        F.coalesce(_at("dataEntrega", "horaEntrega"), F.date_add("dataEntrega", 1).cast("timestamp_ntz"))
    )
    spans = rentals.select("idLocacao", "idCarro", start.alias("inicio"), end.alias("fim")).where("fim > inicio AND idCarro IS NOT NULL")
    # A return comes before a pickup at the same time.
    events = spans.select("*", F.explode(F.array(
        F.struct(F.col("fim").alias("time"), F.lit(0).alias("pickup")), F.struct(F.col("inicio").alias("time"), F.lit(1).alias("pickup"))
    )).alias("event"))
    pickup = F.col("event.pickup")
    counted = running_totals(events, ["idCarro"], ["event"], {"started": pickup, "ended": 1 - pickup})
    others = F.sum(F.when(F.col("event.pickup") == 0, F.col("started")).otherwise(-F.col("ended"))) - 1
    return counted.groupBy("idLocacao", "idCarro", "inicio", "fim").agg(others.alias("conflitos")).where("conflitos > 0")


# Queries over a source folder -------------------------------------------------


def _rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "car_rentals")


def rental_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping rentals of one car, an error that key checks cannot show."""
    return double_bookings(read_table(spark, source_dir, "car_rentals"))


def rental_dim_car(spark: SparkSession, source_dir: str) -> DataFrame:
    return car_dimension(normalized(_rentals(spark, source_dir)))


def rental_dim_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_dimension(_rentals(spark, source_dir))


def rental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact(_rentals(spark, source_dir))


def masked_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return masked(_rentals(spark, source_dir))


def rental_rate_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_stats(_rentals(spark, source_dir))


# Reference statements (DuckDB) over the input table, used by the tests -------


def _latest_sql(columns: str, key: str, extra: str = "") -> str:
    return f"""
SELECT {columns} FROM car_rentals WHERE {key} IS NOT NULL {extra}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY idLocacao DESC) = 1
"""


CUSTOMERS_SQL = _latest_sql("idCliente, nomeCliente, cidadeCliente, estadoCliente, paisCliente", "idCliente")
SELLERS_SQL = _latest_sql(
    "idVendedor, nomeVendedor, CAST(sexoVendedor AS VARCHAR) AS sexoVendedor, estadoVendedor", "idVendedor"
)
FUELS_SQL = _latest_sql("idcombustivel, tipoCombustivel", "idcombustivel")
CARS_SQL = _latest_sql("idCarro, classiCarro, marcaCarro, modeloCarro, anoCarro, idcombustivel", "idCarro")
ODOMETER_SQL = """
SELECT idCarro, dataEntrega, kmCarro FROM car_rentals WHERE idCarro IS NOT NULL AND dataEntrega IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idCarro, dataEntrega ORDER BY idLocacao DESC) = 1
"""
BOOKINGS_SQL = """
SELECT idLocacao, idCliente, idCarro, idVendedor, dataLocacao, horaLocacao, qtdDiaria, vlrDiaria, dataEntrega,
       horaEntrega
FROM car_rentals
"""

CAR_DIMENSION_SQL = f"""
SELECT DISTINCT c.idCarro, o.dataEntrega, c.classiCarro, c.marcaCarro, c.modeloCarro, c.anoCarro, c.idcombustivel,
       f.tipoCombustivel, o.kmCarro
FROM ({CARS_SQL}) c JOIN ({ODOMETER_SQL}) o ON c.idCarro = o.idCarro
LEFT JOIN ({FUELS_SQL}) f ON c.idcombustivel = f.idcombustivel
"""

TIME_DIMENSION_SQL = """
SELECT idLocacao, 'pickup' AS event, dataLocacao AS data, horaLocacao AS hora, day(dataLocacao) AS dia,
       month(dataLocacao) AS mes, year(dataLocacao) AS ano
FROM car_rentals
UNION ALL
SELECT idLocacao, 'return', dataEntrega, horaEntrega, day(dataEntrega), month(dataEntrega), year(dataEntrega)
FROM car_rentals
"""

RENTAL_FACT_SQL = """
SELECT idLocacao, idCliente, idCarro, idVendedor, qtdDiaria, vlrDiaria,
       CAST(qtdDiaria AS DECIMAL(10,0)) * vlrDiaria AS valor_total
FROM car_rentals
"""

MASKED_SQL = """
SELECT idLocacao, sha1(CAST(idCliente AS VARCHAR)) AS idCliente, sha1(nomeCliente) AS nomeCliente,
       sha1(cidadeCliente) AS cidadeCliente, sha1(CAST(idCarro AS VARCHAR)) AS idCarro,
       sha1(CAST(idVendedor AS VARCHAR)) AS idVendedor, sha1(nomeVendedor) AS nomeVendedor,
       vlrDiaria, qtdDiaria, dataLocacao
FROM car_rentals
"""

RATE_STATS_SQL = """
SELECT classiCarro, count(*) AS rentals, min(vlrDiaria) AS min_rate, max(vlrDiaria) AS max_rate,
       CAST(sum(vlrDiaria) AS DOUBLE) / count(vlrDiaria) AS mean_rate, median(CAST(vlrDiaria AS DOUBLE)) AS median_rate
FROM car_rentals GROUP BY classiCarro
"""


def _key_checks_sql(table: str, keys: str, body: str) -> str:
    any_null = " OR ".join(f"{k.strip()} IS NULL" for k in keys.split(","))
    return f"""
SELECT '{table}' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE {any_null}) AS violations
FROM ({body})
UNION ALL
SELECT '{table}', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM ({body}) GROUP BY {keys})
"""


def _orphans_sql(child: str, child_sql: str, ref: str, parent_sql: str, key: str) -> str:
    return f"""
SELECT '{child}', 'orphan_{ref}', count(*) FROM ({child_sql}) c
WHERE c.{ref} IS NOT NULL AND c.{ref} NOT IN (SELECT {key} FROM ({parent_sql}) WHERE {key} IS NOT NULL)
"""


KEY_REPORT_SQL = " UNION ALL ".join([
    _key_checks_sql("rental_customers", "idCliente", CUSTOMERS_SQL),
    _key_checks_sql("rental_sellers", "idVendedor", SELLERS_SQL),
    _key_checks_sql("rental_fuels", "idcombustivel", FUELS_SQL),
    _key_checks_sql("rental_cars", "idCarro", CARS_SQL),
    _key_checks_sql("rental_bookings", "idLocacao", BOOKINGS_SQL),
    _key_checks_sql("rental_odometer", "idCarro, dataEntrega", ODOMETER_SQL),
    _orphans_sql("rental_bookings", BOOKINGS_SQL, "idCliente", CUSTOMERS_SQL, "idCliente"),
    _orphans_sql("rental_bookings", BOOKINGS_SQL, "idCarro", CARS_SQL, "idCarro"),
    _orphans_sql("rental_bookings", BOOKINGS_SQL, "idVendedor", SELLERS_SQL, "idVendedor"),
    _orphans_sql("rental_cars", CARS_SQL, "idcombustivel", FUELS_SQL, "idcombustivel"),
])


DOUBLE_BOOKINGS_SQL = """
WITH t AS (
  SELECT idLocacao, idCarro, qtdDiaria, dataEntrega, horaEntrega, dataLocacao + CAST(lpad(horaLocacao, 5, '0') || ':00' AS TIME) AS inicio
  FROM car_rentals),
r AS (
  SELECT idLocacao, idCarro, inicio, CASE WHEN dataEntrega IS NULL THEN inicio + to_days(CAST(qtdDiaria AS INT))
    WHEN horaEntrega IS NULL THEN dataEntrega + INTERVAL 1 DAY
    ELSE dataEntrega + CAST(lpad(horaEntrega, 5, '0') || ':00' AS TIME) END AS fim FROM t)
SELECT a.idLocacao, a.idCarro, a.inicio, a.fim, count(*) FROM r a JOIN r b
  ON a.idCarro = b.idCarro AND a.idLocacao <> b.idLocacao AND a.inicio < b.fim AND b.inicio < a.fim
WHERE a.fim > a.inicio AND b.fim > b.inicio GROUP BY ALL
"""
