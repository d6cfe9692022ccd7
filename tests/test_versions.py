"""Tables change as a whole or not at all, whenever a run stops."""

import pytest

from bookprep.operators.integrate import ConstraintViolation
from bookprep.plans import feed
from bookprep.sources import tables


class Stop(Exception):
    pass


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_upsert_keeps_a_table_that_has_no_marker_file(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    # Made up for the test: one booking that neither the extract nor the feed has.
    own = tables.reservations(spark, sf0001).limit(1).selectExpr("'INN99999' AS Booking_ID", "* EXCEPT (Booking_ID)")
    own.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table)
    merged = feed.upsert_reservation_feed(spark, sf0001, table)
    assert merged.where("Booking_ID = 'INN99999'").count() == 1 and merged.count() > 1
    assert spark.read.parquet(table).count() == 1
