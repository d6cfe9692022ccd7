"""A hand-sized merge whose every row is known, read through the CSV source."""

import os
import tempfile

from bookprep.operators import bookings as recipe

# Both CSV texts are made up for the test: a handful of bookings covering impossible dates,
# ISO weeks at year ends, duplicates, NULL statuses and odd month names.
RESERVATIONS_CSV = """Booking_ID,stays_in_weekend_nights,stays_in_week_nights,lead_time,arrival_year,arrival_month,arrival_date,market_segment_type,avg_price_per_room,booking_status
INN00001,1,2,30,2017,10,2,Offline,70.0,Not_Canceled
INN00002,0,3,5,2018,2,29,Online,99.5,Canceled
INN00003,2,1,0,2017,1,1,Online,0.0,Not_Canceled
INN00004,0,1,200,2018,12,31,Corporate,120.25,Canceled
INN00004,0,1,200,2018,12,31,Corporate,120.25,Canceled
INN00005,1,1,12,2018,5,,Online,80.0,
"""

HOTEL_CSV = """hotel,booking_status,lead_time,arrival_year,arrival_month,arrival_date_week_number,arrival_date_day_of_month,stays_in_weekend_nights,stays_in_week_nights,market_segment_type,country,avg_price_per_room,email
Resort Hotel,0,40,2015,July,27,1,0,2,Direct,PRT,75.0,a@example.com
City Hotel,1,90,2016,December,52,30,2,5,Groups,,110.5,b@example.com
City Hotel,1,90,2016,December,52,30,2,5,Groups,,110.5,b@example.com
City Hotel,,7,2016,march,10,8,1,1,Direct,GBR,60.0,c@example.com
Resort Hotel,2,15,2016,January,53,1,0,4,Direct,ESP,95.0,d@example.com
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_profile_table_bundle(spark):
    from bookprep.operators.profile import profile_table

    df = spark.createDataFrame([(1, 2.0, "a"), (1, 2.0, "a"), (3, 1.0, None)], "x int, y double, s string")
    p = profile_table(df, "t")
    assert p.shape.first().row_count == 3
    assert p.duplicates.first().duplicate_rows == 1
    assert p.duplicate_groups.first().copies == 2
    assert p.columns.count() == 3
    assert p.correlation.count() == 2
    assert p.preview.count() == 3
