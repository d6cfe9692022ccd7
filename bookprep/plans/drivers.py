"""What goes with cancellation: correlations alone, and with other attributes held equal."""

from __future__ import annotations

from math import isnan

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.operators import bookings as recipe
from bookprep.operators.moments import column_moments
from bookprep.plans.merge import SOURCE, merged_with_source
from bookprep.plans.models import NUMERIC_FEATURES
from bookprep.plans.sql_common import MERGED_CTE


def cancellation_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """For each source and numeric attribute of the merged bookings: Pearson's correlation with
    cancellation, and what is left of it once both are fitted on the other attributes. Bookings with a
    missing or not finite attribute take no part."""
    merged = merged_with_source(spark, folder).withColumn("canceled", F.col("is_canceled").cast("int"))
    found, last, rows = column_moments(merged, [*NUMERIC_FEATURES, "canceled"], F.col(SOURCE)), len(NUMERIC_FEATURES), []
    for source in (recipe.RESERVATIONS_SOURCE, recipe.HOTEL_SOURCE):
        moments = found.get(source)
        for n, attribute in enumerate(NUMERIC_FEATURES):
            both = (float(moments.correlations()[n, last]), moments.partial_correlation(n, last)) if moments else (None, None)
            rows.append((source, attribute, moments.n if moments else 0, *(None if r is None or isnan(r) else r for r in both)))
    return spark.createDataFrame(rows, "source string, attribute string, bookings bigint, r double, partial_r double")


_COMPLETE = " AND ".join(f"isfinite({c}::DOUBLE)" for c in NUMERIC_FEATURES)
#: The plain correlations; those with the other attributes held equal have no short statement.
CANCELLATION_CORRELATIONS_SQL = f"""
WITH {MERGED_CTE}, complete AS (SELECT * FROM merged WHERE {_COMPLETE})
""" + " UNION ALL ".join(
    f"SELECT source, '{c}' AS attribute, count(*) AS bookings, "
    f"CASE WHEN min({c}) < max({c}) AND min(is_canceled) < max(is_canceled) THEN corr({c}, is_canceled::INT) END AS r FROM complete GROUP BY source"
    for c in NUMERIC_FEATURES
)
