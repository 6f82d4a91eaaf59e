"""How busy the rental fleet is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.rentals import CARS_SQL, cars
from cinelake.sources.tables import read_table


def fleet_use(rentals: DataFrame) -> DataFrame:
    """Days available and days rented out per car class and month, months without rentals included.

    A car is available from its first pickup to the latest pickup of the whole
    fleet.  It is out from the pickup day up to the day before its return; a
    missing return date means the booked days.  Days that several rentals of a
    car cover count once.  Rentals without a car id count for no car.
    """
    last_day = rentals.agg(F.max("dataLocacao")).scalar()
    known = rentals.where("idCarro IS NOT NULL AND dataLocacao IS NOT NULL").withColumn("last_day", last_day)

    month = F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH")))
    available = known.groupBy("idCarro", "last_day").agg(F.min("dataLocacao").alias("first_day")).withColumn("mes", month)
    days = F.date_diff(F.least("last_day", F.last_day("mes")), F.greatest("first_day", "mes")) + 1
    available = available.select("idCarro", "mes", days.alias("available"))

    back = F.coalesce("dataEntrega", F.date_add("dataLocacao", F.coalesce("qtdDiaria", F.lit(0))))
    until = F.least(F.greatest(F.date_sub(back, 1), "dataLocacao"), "last_day")
    out = known.select("idCarro", F.explode(F.sequence("dataLocacao", until)).alias("day")).distinct()
    out = out.groupBy("idCarro", F.trunc("day", "month").alias("mes")).agg(F.count("*").alias("out"))

    classes = cars(rentals).select("idCarro", "classiCarro")
    return available.join(out, ["idCarro", "mes"], "left").join(classes, "idCarro").groupBy("classiCarro", "mes").agg(
        F.count("*").alias("carros"), F.sum("available").alias("dias_disponiveis"), F.sum(F.coalesce("out", F.lit(0))).alias("dias_locados")
    ).withColumn("ocupacao_pct", 100 * F.col("dias_locados") / F.col("dias_disponiveis"))


def rental_fleet_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy per car class and month, to see which cars stand idle and where the fleet is too small."""
    return fleet_use(read_table(spark, source_dir, "car_rentals"))


FLEET_USE_SQL = f"""
WITH available AS (
    SELECT idCarro, unnest(generate_series(min(dataLocacao), (SELECT max(dataLocacao) FROM car_rentals), INTERVAL 1 DAY))::DATE AS dia
    FROM car_rentals WHERE idCarro IS NOT NULL GROUP BY idCarro
), rented AS (
    SELECT DISTINCT idCarro, unnest(generate_series(
        dataLocacao, greatest(dataLocacao, coalesce(dataEntrega, dataLocacao + qtdDiaria) - 1), INTERVAL 1 DAY
    ))::DATE AS dia
    FROM car_rentals
)
SELECT c.classiCarro, date_trunc('month', a.dia)::DATE AS mes, count(DISTINCT a.idCarro) AS carros,
       count(*) AS dias_disponiveis, count(r.dia) AS dias_locados, 100.0::DOUBLE * count(r.dia) / count(*) AS ocupacao_pct
FROM available a LEFT JOIN rented r ON a.idCarro = r.idCarro AND a.dia = r.dia JOIN ({CARS_SQL}) c ON a.idCarro = c.idCarro
GROUP BY c.classiCarro, date_trunc('month', a.dia)
"""
