"""SQL text (DuckDB dialect) stating what the feed jobs return, over a view ``booking_feed``.

Lines are cleaned (one trailing carriage return, a byte-order mark on line 1), split at commas
outside double quotes by protecting quoted commas, unquoted, and judged against each layout."""

from bookprep.sources.feed import HOTEL_LAYOUT, LAYOUTS, RESERVATION_LAYOUT

_SPLIT = (
    "list_transform(string_split(array_to_string(list_transform(string_split(text, '\"'), "
    "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '\"'), ','), "
    "lambda x: nullif(regexp_replace(replace(x, chr(1), ','), '^\"(.*)\"$', '\\1'), ''))"
)

_INT = "(f[{i}] IS NULL OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))"
_DEC = "(f[{i}] IS NULL OR regexp_full_match(f[{i}], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}


def _value_checks(layout) -> str:
    parts = []
    for i, f in enumerate(layout.schema.fields, start=1):
        t = f.dataType.simpleString()
        if t == "int":
            parts.append(_INT.format(i=i))
        elif t == "double":
            parts.append(_DEC.format(i=i))
    return " AND ".join(parts)


def _classified(layout) -> str:
    return f"""
{layout.source}_lines AS (
  SELECT *, CASE WHEN text = '' THEN 'empty' WHEN text = '{layout.header}' THEN 'header'
                 WHEN len(f) <> {layout.width} THEN 'field_count'
                 WHEN NOT ({_value_checks(layout)}) THEN 'bad_value' END AS reason
  FROM feed_fields WHERE source = '{layout.source}')"""


def typed_columns(layout) -> str:
    return ", ".join(
        f"CAST(f[{i}] AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {f.name}"
        for i, f in enumerate(layout.schema.fields, start=1)
    )


FEED_CTE = f"""
feed_lines AS (
  SELECT file_name, received_at, line_no, source,
         CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text
  FROM (SELECT DISTINCT file_name, received_at, line_no,
               CASE WHEN starts_with(file_name, 'hotel-booking-') THEN 'hotel'
                    WHEN starts_with(file_name, 'customer-reservations-') THEN 'reservations' END AS source,
               CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
        FROM booking_feed)),
feed_fields AS (SELECT *, {_SPLIT} AS f FROM feed_lines WHERE line_no > 1 AND source IS NOT NULL),
{_classified(HOTEL_LAYOUT)},
{_classified(RESERVATION_LAYOUT)},
current_delivery AS (SELECT file_name, max(received_at) AS received_at FROM feed_lines GROUP BY file_name)"""


def parse_sql(layout) -> str:
    return f"""
WITH {FEED_CTE}
SELECT file_name, received_at, line_no, {typed_columns(layout)}
FROM {layout.source}_lines WHERE reason IS NULL
"""


def good_lines(current_only: bool) -> str:
    join = "JOIN current_delivery USING (file_name, received_at)" if current_only else ""
    return " UNION ALL ".join(
        f"SELECT '{layout.source}' AS source, file_name, received_at, line_no, text AS line "
        f"FROM {layout.source}_lines {join} WHERE reason IS NULL"
        for layout in LAYOUTS
    )


QUARANTINE_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, received_at, line_no, text AS line, reason FROM hotel_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, received_at, line_no, text AS line, reason FROM reservations_lines WHERE reason IS NOT NULL
"""


def _infer(layout) -> str:
    rows = []
    for i, name in enumerate(layout.schema.fieldNames(), start=1):
        int32 = f"(f[{i}] IS NULL OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))"
        int64 = f"(f[{i}] IS NULL OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL))"
        dec = _DEC.format(i=i)
        rows.append(
            f"SELECT '{layout.source}' AS source, {i} AS position, '{name}' AS column_name, "
            f"CASE WHEN count(f[{i}]) = 0 THEN 'string' WHEN bool_and({int32}) THEN 'int' "
            f"WHEN bool_and({int64}) THEN 'bigint' WHEN bool_and({dec}) THEN 'double' ELSE 'string' END "
            f"AS inferred_type FROM {layout.source}_lines WHERE reason IS NULL"
        )
    return " UNION ALL ".join(rows)


INFER_FEED_SCHEMA_SQL = f"""
WITH {FEED_CTE}
{_infer(HOTEL_LAYOUT)} UNION ALL {_infer(RESERVATION_LAYOUT)}
"""

PARSE_HOTEL_FEED_SQL = parse_sql(HOTEL_LAYOUT)
PARSE_RESERVATION_FEED_SQL = parse_sql(RESERVATION_LAYOUT)

FEED_INCREMENTAL_LOAD_SQL = f"""
WITH {FEED_CTE}, g AS ({good_lines(True)})
SELECT file_name, line_no, received_at, line FROM g
"""

FEED_STREAM_INGEST_SQL = f"""
WITH {FEED_CTE}
{good_lines(False)}
"""

FEED_DAILY_RECEIPTS_SQL = f"""
WITH {FEED_CTE},
bad AS (SELECT file_name, received_at, line_no FROM hotel_lines WHERE reason IS NOT NULL
        UNION ALL SELECT file_name, received_at, line_no FROM reservations_lines WHERE reason IS NOT NULL),
l AS (SELECT feed_lines.*, CAST(timezone('UTC', received_at) AS DATE) AS receipt_date,
             EXISTS (SELECT 1 FROM bad b WHERE b.file_name = feed_lines.file_name
                     AND b.received_at = feed_lines.received_at AND b.line_no = feed_lines.line_no) AS malformed
      FROM feed_lines WHERE source IS NOT NULL)
SELECT receipt_date, source, count(DISTINCT file_name) AS files,
       count(DISTINCT (file_name, received_at)) AS deliveries,
       count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND malformed) AS malformed_lines
FROM l GROUP BY ALL
"""

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
           "October", "November", "December")
_MONTH_CASE = "CASE arrival_month " + " ".join(
    f"WHEN '{m}' THEN {n}" for n, m in enumerate(_MONTHS, start=1)
) + " ELSE 0 END"

FEED_STREAM_CANCELLATIONS_SQL = f"""
WITH {FEED_CTE},
h AS (SELECT {typed_columns(HOTEL_LAYOUT)} FROM hotel_lines JOIN current_delivery USING (file_name, received_at)
      WHERE reason IS NULL),
r AS (SELECT {typed_columns(RESERVATION_LAYOUT)} FROM reservations_lines JOIN current_delivery USING (file_name, received_at)
      WHERE reason IS NULL)
SELECT 'hotel' AS source, arrival_year, CAST({_MONTH_CASE} AS INTEGER) AS arrival_month, count(*) AS bookings,
       count(*) FILTER (WHERE booking_status IS DISTINCT FROM 0) AS cancelled
FROM h GROUP BY ALL
UNION ALL
SELECT 'reservations', arrival_year, arrival_month, count(*),
       count(*) FILTER (WHERE booking_status IS NOT DISTINCT FROM 'Canceled')
FROM r GROUP BY ALL
"""

UPSERT_RESERVATION_FEED_SQL = f"""
WITH {FEED_CTE},
r AS (SELECT received_at, file_name, line_no, {typed_columns(RESERVATION_LAYOUT)}
      FROM reservations_lines JOIN current_delivery USING (file_name, received_at) WHERE reason IS NULL),
chosen AS (
  SELECT * EXCLUDE (received_at, file_name, line_no, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Booking_ID ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
    FROM r) WHERE rn = 1)
SELECT * FROM (SELECT DISTINCT * FROM guest_reservations) t
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.Booking_ID = t.Booking_ID)
UNION ALL SELECT * FROM chosen
"""


_TYPE_NAMES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END"

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {FEED_CTE},
expected AS (
  SELECT CASE table_name WHEN 'hotel_bookings' THEN 'hotel' ELSE 'reservations' END AS source, column_name,
         CAST(ordinal_position AS INTEGER) AS expected_position, {_TYPE_NAMES} AS table_type
  FROM information_schema.columns WHERE table_name IN ('hotel_bookings', 'guest_reservations')),
headers AS (
  SELECT source, file_name, received_at, unnest(string_split(text, ',')) AS column_name,
         generate_subscripts(string_split(text, ','), 1) AS position
  FROM feed_lines WHERE line_no = 1 AND source IS NOT NULL),
per_delivery AS (
  SELECT h.source, h.column_name, h.file_name, h.received_at,
         max(CASE WHEN h.position = e.expected_position THEN 1 ELSE 0 END) AS same
  FROM headers h LEFT JOIN expected e ON h.source = e.source AND h.column_name = e.column_name
  GROUP BY ALL),
delivered AS (
  SELECT source, column_name, count(*) AS deliveries_with_column, sum(same)::BIGINT AS deliveries_same_position
  FROM per_delivery GROUP BY ALL),
inferred AS ({_infer(HOTEL_LAYOUT)} UNION ALL {_infer(RESERVATION_LAYOUT)})
SELECT coalesce(e.source, d.source) AS source, coalesce(e.column_name, d.column_name) AS column_name,
       e.expected_position, e.table_type, coalesce(d.deliveries_with_column, 0) AS deliveries_with_column,
       coalesce(d.deliveries_same_position, 0) AS deliveries_same_position,
       CASE WHEN d.source IS NOT NULL THEN i.inferred_type END AS inferred_type
FROM expected e FULL OUTER JOIN delivered d ON e.source = d.source AND e.column_name = d.column_name
LEFT JOIN inferred i ON i.source = coalesce(e.source, d.source) AND i.column_name = coalesce(e.column_name, d.column_name)
"""
