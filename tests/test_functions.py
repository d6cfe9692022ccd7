"""Column functions against Python's own date and Unicode rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookprep.functions.codes import flag_to_label, label_to_boolean, month_name_to_number, suggested_month
from bookprep.functions.dates import date_from_parts, iso_week, iso_year, utc_date
from bookprep.functions.text import casefold, email_domain, normalise_email


def test_date_from_parts_never_raises(spark):
    rows = [(2018, 2, 29), (2016, 2, 29), (2018, 4, 31), (2018, 1, 0), (2018, 1, 32), (2018, 13, 1), (2018, 5, None)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [None, dt.date(2016, 2, 29), None, None, None, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=40))
def test_iso_week_matches_python(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(iso_year(F.col("d")).cast("int"), iso_week(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [d.isocalendar()[:2] for d in days]


def test_status_and_month_codes(spark):
    df = spark.createDataFrame(
        [(0, "July", "Canceled"), (1, "july", "canceled"), (None, " May", None), (2, "Sept", "Canceled "), (-1, None, "Not_Canceled")],
        "s int, m string, label string",
    )
    got = df.select(
        flag_to_label(F.col("s")), month_name_to_number(F.col("m")), suggested_month(F.col("m")),
        label_to_boolean(F.col("label")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Not_Canceled", 7, 7, True),
        ("Canceled", 0, 7, False),
        ("Canceled", 0, 5, False),
        ("Canceled", 0, 9, False),
        ("Canceled", 0, None, False),
    ]


def test_casefold_matches_python(spark):
    # Made-up mailboxes for the test, covering characters whose folding differs from lower case.
    words = ["ßlopel@Webmail.TEST", "STRASSE", "Straße", "ΣΊΣΥΦΟΣ", "ﬁle", "Ǆemal", "ÅNGSTRÖM", "plain", "ſ", "İstanbul"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(casefold(F.col("w"))).collect()]
    assert got == [w.casefold() for w in words]


def test_normalise_email_and_domain(spark):
    # Made-up addresses for the test.
    df = spark.createDataFrame([("  A.B@Mail.Example ",), ("noatsign",), (None,), ("x@y@z.test",)], "e string")
    got = df.select(normalise_email(F.col("e")).alias("n")).select("n", email_domain(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [
        ("a.b@mail.example", "mail.example"), ("noatsign", None), (None, None), ("x@y@z.test", "z.test")
    ]


def test_utc_date_ignores_session_zone(spark):
    instant = int(dt.datetime(2017, 3, 12, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    df = spark.range(1)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(utc_date(F.timestamp_seconds(F.lit(instant)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2017, 3, 12)
