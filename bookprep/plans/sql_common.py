"""Shared SQL text (DuckDB dialect) that states what the booking jobs return.

The jobs themselves are DataFrame plans; these statements are independent formulations of the
same results over views named after the tables, used to check the jobs."""

# Month names in the order January..December, as SQL CASE arms for the exact-name recoding.
MONTH_CASE = (
    "CASE {col} WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 "
    "WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 "
    "WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 "
    "WHEN 'November' THEN 11 WHEN 'December' THEN 12 ELSE 0 END"
)

CLEAN_RESERVATIONS_CTE = """
clean_res AS (
  SELECT Booking_ID AS booking_id, stays_in_weekend_nights, stays_in_week_nights, lead_time,
         arrival_year, arrival_month, arrival_date AS arrival_date_day_of_month,
         market_segment_type, avg_price_per_room, booking_status,
         CAST(weekofyear(try(make_date(arrival_year, arrival_month, arrival_date))) AS INTEGER)
           AS arrival_date_week_number,
         CAST(NULL AS VARCHAR) AS hotel, CAST(NULL AS VARCHAR) AS country,
         CAST(NULL AS VARCHAR) AS email
  FROM (SELECT DISTINCT * FROM guest_reservations)
)"""

CLEAN_HOTEL_CTE = f"""
clean_hotel AS (
  SELECT DISTINCT hotel,
         CASE WHEN booking_status = 0 THEN 'Not_Canceled' ELSE 'Canceled' END AS booking_status,
         lead_time, arrival_year, CAST({MONTH_CASE.format(col='arrival_month')} AS INTEGER) AS arrival_month,
         arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
         stays_in_week_nights, market_segment_type, country, avg_price_per_room, email
  FROM hotel_bookings
)"""

MERGED_CTE = f"""
{CLEAN_RESERVATIONS_CTE},
{CLEAN_HOTEL_CTE},
merged AS (
  SELECT 'reservations' AS source, booking_id AS id, hotel, lead_time, arrival_year, arrival_month,
         arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
         stays_in_week_nights, market_segment_type, country, avg_price_per_room, email,
         coalesce(booking_status = 'Canceled', false) AS is_canceled
  FROM clean_res
  UNION ALL
  SELECT 'hotel', NULL, hotel, lead_time, arrival_year, arrival_month,
         arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
         stays_in_week_nights, market_segment_type, country, avg_price_per_room, email,
         coalesce(booking_status = 'Canceled', false)
  FROM clean_hotel
)"""
