"""How full the books are: bookings made, arriving and still to come, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.functions.dates import date_from_parts
from bookprep.plans.merge import SOURCE, merged_with_source
from bookprep.plans.sql_common import MERGED_CTE


def bookings_on_the_books(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, hotel and day on which bookings were made or arrive: how many, and how many made
    until then are still to arrive, with the cancelled ones among them.

    Bookings are first added up per day, so the running sums see one row per hotel and day."""
    arrival = date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))
    stays = merged_with_source(spark, folder).where("lead_time >= 0").withColumn("arrival", F.unix_date(arrival))
    made = F.col("arrival") - F.col("lead_time").cast("long")
    first_day = F.unix_date(F.lit("0001-01-01").cast("date"))
    events = stays.where(F.col("arrival").isNotNull() & (made >= first_day)).select(
        SOURCE, "hotel", "is_canceled",
        F.inline(F.array(F.struct(made.alias("day"), F.lit(1).alias("booked")), F.struct(F.col("arrival").cast("long").alias("day"), F.lit(0).alias("booked")))),
    )
    counted = events.groupBy(SOURCE, "hotel", "day").agg(
        F.expr("count_if(booked = 1)").alias("booked"), F.expr("count_if(booked = 0)").alias("arriving"),
        F.expr("sum(if(is_canceled, 2 * booked - 1, 0))").alias("canceled"),
    )
    until = Window.partitionBy(SOURCE, "hotel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        SOURCE, "hotel", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "booked", "arriving",
        F.sum(F.col("booked") - F.col("arriving")).over(until).alias("open_bookings"), F.sum("canceled").over(until).alias("open_canceled"),
    )


BOOKINGS_ON_THE_BOOKS_SQL = f"""
WITH {MERGED_CTE},
b AS (
  SELECT source, hotel, is_canceled, try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS arrives, lead_time
  FROM merged WHERE lead_time >= 0),
c AS (SELECT *, arrives - lead_time AS made FROM b WHERE arrives IS NOT NULL AND lead_time <= arrives - DATE '0001-01-01'),
days AS (SELECT source, hotel, made AS day FROM c UNION SELECT source, hotel, arrives FROM c),
sums AS (
  SELECT source, hotel, day, sum(b) AS booked, sum(a) AS arriving, sum(cb) AS cb, sum(ca) AS ca
  FROM (SELECT source, hotel, made AS day, 1 AS b, 0 AS a, is_canceled::INT AS cb, 0 AS ca FROM c
        UNION ALL SELECT source, hotel, arrives, 0, 1, 0, is_canceled::INT FROM c) GROUP BY ALL)
SELECT source, hotel, day, booked, arriving,
       sum(booked - arriving) OVER w AS open_bookings, sum(cb - ca) OVER w AS open_canceled
FROM sums WINDOW w AS (PARTITION BY source, hotel ORDER BY day)
"""
