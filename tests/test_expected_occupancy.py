import pytest
from pyspark.sql import functions as F

from bookprep.plans import models, stays


def test_expected_rooms_come_close_to_those_used(spark, sf001, tmp_path, monkeypatch):
    model = str(tmp_path / "model")
    models.train_cancellation_model(models.merged_with_source(spark, sf001), model)
    nights = stays.expected_occupancy(spark, sf001, model).toPandas()
    assert (nights.expected_rooms >= 0).all() and (nights.expected_rooms <= nights.booked_rooms).all()
    assert (nights.actual_rooms <= nights.booked_rooms).all() and not nights.duplicated(["source", "hotel", "night"]).any()
    assert nights.expected_rooms.sum() == pytest.approx(nights.actual_rooms.sum(), rel=0.1)
    booked = stays.with_stay(models.feed_bookings(spark, sf001)).agg(F.sum("nights")).first()[0]
    assert nights.booked_rooms.sum() == booked
    # What became of the bookings has no part in the forecast.
    known = models.feed_bookings
    monkeypatch.setattr(models, "feed_bookings", lambda *args, **named: known(*args, **named).withColumn("is_canceled", ~F.col("is_canceled")))
    other = stays.expected_occupancy(spark, sf001, model).toPandas()
    assert other.expected_rooms.sum() == pytest.approx(nights.expected_rooms.sum()) and other.actual_rooms.sum() != nights.actual_rooms.sum()
