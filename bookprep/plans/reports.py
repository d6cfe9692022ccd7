"""Business reports over the merged bookings: cancellations, prices, stays, revenue, countries.

Generated hotel ids play no part in these reports, so they read the merged rows without
numbering the hotel source (one shuffle and sort fewer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookprep.functions.dates import date_from_parts, day_number, iso_week, iso_year, week_start
from bookprep.functions.numbers import finite_or_null, not_nan_or_null, safe_ratio
from bookprep.functions.text import normalise_country
from bookprep.operators import bookings as recipe
from bookprep.operators import quantiles
from bookprep.plans.merge import SOURCE, merged_with_source
from bookprep.plans.sql_common import CLEAN_HOTEL_CTE, MERGED_CTE
from bookprep.sources import tables


def _cancel_stats():
    return [
        F.count(F.lit(1)).alias("bookings"),
        F.count_if("is_canceled").alias("cancelled"),
    ]


def cancellation_by_arrival_month(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations and rate per source and arrival year-month (month 0 marks an
    unrecognised hotel month and is kept as its own group)."""
    merged = merged_with_source(spark, folder)
    out = merged.groupBy(SOURCE, "arrival_year", "arrival_month").agg(*_cancel_stats())
    return out.withColumn("cancel_rate", safe_ratio(F.col("cancelled"), F.col("bookings")))


CANCELLATION_BY_ARRIVAL_MONTH_SQL = f"""
WITH {MERGED_CTE}
SELECT source, arrival_year, arrival_month, count(*) AS bookings,
       count(*) FILTER (WHERE is_canceled) AS cancelled,
       (count(*) FILTER (WHERE is_canceled))::DOUBLE / count(*) AS cancel_rate
FROM merged GROUP BY ALL
"""

LEAD_TIME_BANDS = ((0, 6, "0-6"), (7, 30, "7-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, 365, "181-365"))


def lead_time_band(lead_time):
    """Lead-time band label: '0-6', '7-30', '31-90', '91-180', '181-365', '366+' (inclusive
    bounds), 'negative' below 0, NULL for NULL."""
    expr = F.when(lead_time < 0, F.lit("negative"))
    for lo, hi, label in LEAD_TIME_BANDS:
        expr = expr.when(lead_time.between(lo, hi), F.lit(label))
    return expr.when(lead_time > 365, F.lit("366+"))


def cancellation_by_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate and average price per source and lead-time band."""
    merged = merged_with_source(spark, folder)
    out = merged.groupBy(SOURCE, lead_time_band(F.col("lead_time")).alias("lead_time_band")).agg(
        *_cancel_stats(), F.avg(not_nan_or_null(F.col("avg_price_per_room"))).alias("avg_price")
    )
    return out.select(
        SOURCE, "lead_time_band", "bookings", "cancelled",
        safe_ratio(F.col("cancelled"), F.col("bookings")).alias("cancel_rate"), "avg_price",
    )


CANCELLATION_BY_LEAD_TIME_SQL = f"""
WITH {MERGED_CTE}, banded AS (
  SELECT *, CASE WHEN lead_time < 0 THEN 'negative' WHEN lead_time <= 6 THEN '0-6'
    WHEN lead_time <= 30 THEN '7-30' WHEN lead_time <= 90 THEN '31-90'
    WHEN lead_time <= 180 THEN '91-180' WHEN lead_time <= 365 THEN '181-365'
    WHEN lead_time > 365 THEN '366+' END AS lead_time_band FROM merged)
SELECT source, lead_time_band, count(*) AS bookings, count(*) FILTER (WHERE is_canceled) AS cancelled,
       (count(*) FILTER (WHERE is_canceled))::DOUBLE / count(*) AS cancel_rate,
       avg(avg_price_per_room) FILTER (WHERE NOT isnan(avg_price_per_room)) AS avg_price
FROM banded GROUP BY ALL
"""


def _clean_hotel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return recipe.dedup_hotel_bookings(tables.hotel_bookings(spark, folder))


def cancellation_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation rate and mean lead time per hotel and guest country (trimmed, upper-cased)."""
    hotel = _clean_hotel_rows(spark, folder)
    out = hotel.groupBy("hotel", normalise_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "Canceled").alias("cancelled"),
        F.avg("lead_time").alias("avg_lead_time"),
    )
    return out.select(
        "hotel", "country", "bookings", "cancelled",
        safe_ratio(F.col("cancelled"), F.col("bookings")).alias("cancel_rate"), "avg_lead_time",
    )


CANCELLATION_BY_COUNTRY_SQL = f"""
WITH {CLEAN_HOTEL_CTE}
SELECT hotel, upper(trim(country)) AS country, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'Canceled') AS cancelled,
       (count(*) FILTER (WHERE booking_status = 'Canceled'))::DOUBLE / count(*) AS cancel_rate,
       avg(lead_time) AS avg_lead_time
FROM clean_hotel GROUP BY ALL
"""


def price_by_hotel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average, minimum and maximum room price of bookings that were not cancelled, per hotel and
    arrival year-month; NULL and NaN prices count as bookings but not in the statistics."""
    merged = merged_with_source(spark, folder).where(~F.col("is_canceled"))
    price = not_nan_or_null(F.col("avg_price_per_room"))
    return merged.groupBy("hotel", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(price).alias("priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


PRICE_BY_HOTEL_MONTH_SQL = f"""
WITH {MERGED_CTE}, p AS (
  SELECT hotel, arrival_year, arrival_month,
         CASE WHEN NOT isnan(avg_price_per_room) THEN avg_price_per_room END AS price
  FROM merged WHERE NOT is_canceled)
SELECT hotel, arrival_year, arrival_month, count(*) AS bookings, count(price) AS priced,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM p GROUP BY ALL
"""


def stay_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per source and total nights, with each group's share of its source and the
    share of weekend nights among its nights."""
    merged = merged_with_source(spark, folder)
    total = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    per = merged.groupBy(SOURCE, total.alias("total_nights")).agg(
        *_cancel_stats(),
        F.sum("stays_in_weekend_nights").alias("__weekend"),
        F.sum(total).alias("__nights"),
    )
    source_rows = F.sum("bookings").over(Window.partitionBy(SOURCE))
    return per.select(
        SOURCE, "total_nights", "bookings", "cancelled",
        safe_ratio(F.col("bookings"), source_rows).alias("share"),
        safe_ratio(F.col("__weekend"), F.col("__nights")).alias("weekend_night_share"),
    )


STAY_LENGTH_DISTRIBUTION_SQL = f"""
WITH {MERGED_CTE}, g AS (
  SELECT source, stays_in_weekend_nights + stays_in_week_nights AS total_nights,
         count(*) AS bookings, count(*) FILTER (WHERE is_canceled) AS cancelled,
         sum(stays_in_weekend_nights) FILTER (WHERE stays_in_week_nights IS NOT NULL) AS wk,
         sum(stays_in_weekend_nights + stays_in_week_nights) AS nights
  FROM merged GROUP BY ALL)
SELECT source, total_nights, bookings, cancelled,
       bookings::DOUBLE / sum(bookings) OVER (PARTITION BY source) AS share,
       CASE WHEN nights <> 0 THEN wk::DOUBLE / nights END AS weekend_night_share
FROM g
"""


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel bookings per guest country, share of all bookings, cancellation rate and rank."""
    hotel = _clean_hotel_rows(spark, folder)
    per = hotel.groupBy(normalise_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == "Canceled").alias("cancelled"),
    )
    total = hotel.agg(F.count(F.lit(1))).scalar()
    # One row per distinct country code: the rank's single-partition window stays small.
    return per.select(
        "country", "bookings",
        safe_ratio(F.col("bookings"), total).alias("share"),
        "cancelled",
        safe_ratio(F.col("cancelled"), F.col("bookings")).alias("cancel_rate"),
        F.rank().over(Window.orderBy(F.desc("bookings"))).cast("int").alias("rank"),
    )


COUNTRY_SHARE_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, g AS (
  SELECT upper(trim(country)) AS country, count(*) AS bookings,
         count(*) FILTER (WHERE booking_status = 'Canceled') AS cancelled
  FROM clean_hotel GROUP BY ALL)
SELECT country, bookings, bookings::DOUBLE / sum(bookings) OVER () AS share, cancelled,
       cancelled::DOUBLE / bookings AS cancel_rate,
       CAST(rank() OVER (ORDER BY bookings DESC) AS INTEGER) AS rank
FROM g
"""


def top_countries_per_hotel(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` guest countries by bookings in each hotel, ties at the boundary included."""
    hotel = _clean_hotel_rows(spark, folder).where(F.col("hotel").isNotNull() & F.col("country").isNotNull())
    per = hotel.groupBy("hotel", normalise_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("bookings")
    )
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("hotel").orderBy(F.desc("bookings"))).cast("int")
    )
    return ranked.where(F.col("rank") <= top)


TOP_COUNTRIES_PER_HOTEL_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, g AS (
  SELECT hotel, upper(trim(country)) AS country, count(*) AS bookings
  FROM clean_hotel WHERE hotel IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY hotel ORDER BY bookings DESC) AS INTEGER) AS rank FROM g)
SELECT hotel, country, bookings, rank FROM r WHERE rank <= 5
"""


def weekly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and cancellations per source and ISO week of the arrival date, with the
    cancellation rate over that week and the three calendar weeks before it."""
    merged = merged_with_source(spark, folder)
    arrival = date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))
    dated = merged.withColumn("__d", arrival).where(F.col("__d").isNotNull())
    per = dated.groupBy(
        SOURCE,
        iso_year(F.col("__d")).cast("int").alias("iso_year"),
        iso_week(F.col("__d")).cast("int").alias("iso_week"),
        (day_number(week_start(F.col("__d"))) / 7).cast("long").alias("__week"),
    ).agg(F.count(F.lit(1)).alias("arrivals"), F.count_if("is_canceled").alias("cancelled"))
    trailing = Window.partitionBy(SOURCE).orderBy("__week").rangeBetween(-3, 0)
    return per.select(
        SOURCE, "iso_year", "iso_week", "arrivals", "cancelled",
        safe_ratio(F.sum("cancelled").over(trailing), F.sum("arrivals").over(trailing)).alias(
            "trailing_cancel_rate"
        ),
    )


WEEKLY_ARRIVALS_SQL = f"""
WITH {MERGED_CTE}, d AS (
  SELECT source, is_canceled, try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS dt
  FROM merged),
g AS (
  SELECT source, CAST(isoyear(dt) AS INTEGER) AS iso_year, CAST(weekofyear(dt) AS INTEGER) AS iso_week,
         date_diff('day', DATE '1970-01-05', CAST(date_trunc('week', dt) AS DATE)) // 7 AS wk,
         count(*) AS arrivals, count(*) FILTER (WHERE is_canceled) AS cancelled
  FROM d WHERE dt IS NOT NULL GROUP BY ALL)
SELECT source, iso_year, iso_week, arrivals, cancelled,
       sum(cancelled) OVER w ::DOUBLE / sum(arrivals) OVER w AS trailing_cancel_rate
FROM g WINDOW w AS (PARTITION BY source ORDER BY wk RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def room_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Room nights, room revenue and average daily rate of bookings that were not cancelled,
    per source, hotel and arrival year-month. Revenue counts rows with a finite price and known
    nights; the rate divides it by those rows' nights."""
    merged = merged_with_source(spark, folder).where(~F.col("is_canceled"))
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    price = finite_or_null(F.col("avg_price_per_room"))
    counted = price.isNotNull() & nights.isNotNull()
    out = merged.groupBy(SOURCE, "hotel", "arrival_year", "arrival_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(nights), F.lit(0)).cast("long").alias("room_nights"),
        F.coalesce(F.sum(F.when(counted, price * nights)), F.lit(0.0)).alias("revenue"),
        F.sum(F.when(counted, nights)).alias("__counted_nights"),
    )
    return out.withColumn("adr", safe_ratio(F.col("revenue"), F.col("__counted_nights"))).drop("__counted_nights")


ROOM_REVENUE_BY_MONTH_SQL = f"""
WITH {MERGED_CTE}, r AS (
  SELECT source, hotel, arrival_year, arrival_month,
         stays_in_weekend_nights + stays_in_week_nights AS nights,
         CASE WHEN isfinite(avg_price_per_room) THEN avg_price_per_room END AS price
  FROM merged WHERE NOT is_canceled),
g AS (
  SELECT source, hotel, arrival_year, arrival_month, count(*) AS bookings,
         coalesce(sum(nights), 0)::BIGINT AS room_nights,
         coalesce(sum(price * nights) FILTER (WHERE price IS NOT NULL AND nights IS NOT NULL), 0.0) AS revenue,
         sum(nights) FILTER (WHERE price IS NOT NULL AND nights IS NOT NULL) AS cn
  FROM r GROUP BY ALL)
SELECT source, hotel, arrival_year, arrival_month, bookings, room_nights, revenue,
       CASE WHEN cn <> 0 THEN revenue / cn END AS adr
FROM g
"""


def price_outliers(spark: SparkSession, folder: str, min_rows: int = 20, fence: float = 3.0) -> DataFrame:
    """Hotel bookings whose price lies beyond ``fence`` interquartile ranges outside the
    nearest-rank quartiles of their (hotel, segment) group; groups need ``min_rows`` prices."""
    hotel = _clean_hotel_rows(spark, folder)
    price = not_nan_or_null(F.col("avg_price_per_room"))
    priced = hotel.select("hotel", "market_segment_type", price.alias("avg_price_per_room")).where(
        F.col("avg_price_per_room").isNotNull()
    )
    groups = ["hotel", "market_segment_type"]
    quart = quantiles.nearest_rank_percentiles(
        priced, groups, F.col("avg_price_per_room"), {"q1": 0.25, "q3": 0.75}, count_col="__n"
    ).where(F.col("__n") >= min_rows)
    counts = priced.groupBy(*groups, "avg_price_per_room").agg(F.count(F.lit(1)).alias("rows"))
    cond = [counts[g].eqNullSafe(quart[g]) for g in groups]
    joined = counts.join(quart, on=cond).select(
        counts["hotel"], counts["market_segment_type"], "avg_price_per_room", "rows", "q1", "q3"
    )
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("avg_price_per_room") < F.col("q1") - fence * iqr) | (
        F.col("avg_price_per_room") > F.col("q3") + fence * iqr
    )
    return joined.where(outside)


PRICE_OUTLIERS_SQL = f"""
WITH {CLEAN_HOTEL_CTE}, p AS (
  SELECT hotel, market_segment_type, avg_price_per_room AS price FROM clean_hotel
  WHERE avg_price_per_room IS NOT NULL AND NOT isnan(avg_price_per_room)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY hotel, market_segment_type ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY hotel, market_segment_type) AS n FROM p),
q AS (
  SELECT hotel, market_segment_type, min(price) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
         min(price) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
  FROM r GROUP BY ALL HAVING max(n) >= 20)
SELECT p.hotel, p.market_segment_type, p.price AS avg_price_per_room, count(*) AS rows, q.q1, q.q3
FROM p JOIN q ON p.hotel IS NOT DISTINCT FROM q.hotel AND p.market_segment_type IS NOT DISTINCT FROM q.market_segment_type
WHERE p.price < q.q1 - 3 * (q.q3 - q.q1) OR p.price > q.q3 + 3 * (q.q3 - q.q1)
GROUP BY ALL
"""


def lead_time_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank quartiles and maximum of lead time per source and outcome."""
    merged = merged_with_source(spark, folder)
    return quantiles.nearest_rank_percentiles(
        merged, [SOURCE, "is_canceled"], F.col("lead_time"),
        {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_col="bookings", max_col="max",
    )


LEAD_TIME_QUARTILES_SQL = f"""
WITH {MERGED_CTE}, r AS (
  SELECT source, is_canceled, lead_time,
         row_number() OVER (PARTITION BY source, is_canceled ORDER BY lead_time) AS rn,
         count(*) OVER (PARTITION BY source, is_canceled) AS n
  FROM merged WHERE lead_time IS NOT NULL)
SELECT source, is_canceled, max(n) AS bookings,
       min(lead_time) FILTER (WHERE rn = ceil(0.25 * n)) AS p25,
       min(lead_time) FILTER (WHERE rn = ceil(0.5 * n)) AS p50,
       min(lead_time) FILTER (WHERE rn = ceil(0.75 * n)) AS p75, max(lead_time) AS max
FROM r GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles (10, 50, 90, 99) per source and hotel, from mergeable
    sketches: one pass, bounded memory per group."""
    merged = merged_with_source(spark, folder)
    price = finite_or_null(F.col("avg_price_per_room"))
    return quantiles.approx_percentiles(
        merged.select(SOURCE, "hotel", price.alias("price")), [SOURCE, "hotel"], F.col("price"),
        {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}, count_col="priced",
    )


def bookings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and cancellations per (source, year, month) with subtotals per source and year,
    per source, and a grand total; ``level`` tells a subtotal from a NULL-valued group."""
    merged = merged_with_source(spark, folder)
    out = merged.rollup(SOURCE, "arrival_year", "arrival_month").agg(
        *_cancel_stats(), F.grouping_id().alias("__gid")
    ).where(F.col("__gid") < 7)
    # Spark's rollup of an empty table has no total; a plain aggregate always has one.
    total = merged.agg(*_cancel_stats()).select(
        *(F.lit(None).cast(out.schema[c].dataType).alias(c) for c in (SOURCE, "arrival_year", "arrival_month")),
        "bookings", "cancelled", F.lit(7).cast("long").alias("__gid"),
    )
    out = out.unionByName(total)
    level = (
        F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "year")
        .when(F.col("__gid") == 3, "source").otherwise("total")
    )
    return out.select(level.alias("level"), SOURCE, "arrival_year", "arrival_month", "bookings", "cancelled")


BOOKINGS_ROLLUP_SQL = f"""
WITH {MERGED_CTE}
SELECT CASE grouping(source, arrival_year, arrival_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
         WHEN 3 THEN 'source' ELSE 'total' END AS level,
       source, arrival_year, arrival_month, count(*) AS bookings,
       count(*) FILTER (WHERE is_canceled) AS cancelled
FROM merged GROUP BY ROLLUP (source, arrival_year, arrival_month)
"""


def arrival_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: first and last arrival date, the days in between, the days with and without
    arrivals, and the rows whose arrival date is unknown or impossible."""
    merged = merged_with_source(spark, folder)
    arrival = date_from_parts(F.col("arrival_year"), F.col("arrival_month"), F.col("arrival_date_day_of_month"))
    per = merged.withColumn("__d", arrival).groupBy(SOURCE).agg(
        F.min("__d").alias("first_arrival"),
        F.max("__d").alias("last_arrival"),
        F.count_distinct("__d").cast("int").alias("days_with_arrivals"),
        F.count_if(F.col("__d").isNull()).cast("long").alias("rows_without_date"),
    )
    span = (F.datediff("last_arrival", "first_arrival") + 1).cast("int")
    return per.select(
        SOURCE, "first_arrival", "last_arrival", span.alias("days_in_span"), "days_with_arrivals",
        (span - F.col("days_with_arrivals")).cast("int").alias("days_without_arrivals"),
        "rows_without_date",
    )


ARRIVAL_CALENDAR_COVERAGE_SQL = f"""
WITH {MERGED_CTE}, d AS (
  SELECT source, try(make_date(arrival_year, arrival_month, arrival_date_day_of_month)) AS dt FROM merged)
SELECT source, min(dt) AS first_arrival, max(dt) AS last_arrival,
       CAST(max(dt) - min(dt) + 1 AS INTEGER) AS days_in_span,
       CAST(count(DISTINCT dt) AS INTEGER) AS days_with_arrivals,
       CAST(max(dt) - min(dt) + 1 - count(DISTINCT dt) AS INTEGER) AS days_without_arrivals,
       count(*) FILTER (WHERE dt IS NULL) AS rows_without_date
FROM d GROUP BY source
"""


def cancellation_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and hotel (as written; reservation rows carry no hotel): bookings, cancellations
    and rate, with mean lead time, mean finite room price and mean nights of stay."""
    merged = merged_with_source(spark, folder)
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    out = merged.groupBy(SOURCE, "hotel").agg(
        *_cancel_stats(),
        F.avg("lead_time").alias("avg_lead_time"),
        F.avg(finite_or_null(F.col("avg_price_per_room"))).alias("avg_price"),
        F.avg(nights).alias("avg_nights"),
    )
    return out.select(
        SOURCE, "hotel", "bookings", "cancelled",
        safe_ratio(F.col("cancelled"), F.col("bookings")).alias("cancel_rate"),
        "avg_lead_time", "avg_price", "avg_nights",
    )


CANCELLATION_BY_HOTEL_SQL = f"""
WITH {MERGED_CTE}
SELECT source, hotel, count(*) AS bookings, count(*) FILTER (WHERE is_canceled) AS cancelled,
       (count(*) FILTER (WHERE is_canceled))::DOUBLE / count(*) AS cancel_rate,
       avg(lead_time) AS avg_lead_time,
       avg(CASE WHEN isfinite(avg_price_per_room) THEN avg_price_per_room END) AS avg_price,
       avg(stays_in_weekend_nights + stays_in_week_nights) AS avg_nights
FROM merged GROUP BY ALL
"""
