"""The delivered booking feed: raw CSV lines of extract files, parsed with declared schemas.

Each delivery is one file: line 1 is the header, then one comma-separated line per booking.
Lines are classified on the executors with Spark's own string functions; nothing is parsed
row by row in Python. A data line either becomes a typed row of its source or lands in the
quarantine with the first reason that applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookprep.functions.text import is_decimal_text, is_int32_text, is_int64_text
from bookprep.operators.bookings import HOTEL_SCHEMA, RESERVATION_SCHEMA
from bookprep.operators.skew import salted_join

HOTEL_PREFIX = "hotel-booking-"
RESERVATION_PREFIX = "customer-reservations-"
BYTE_ORDER_MARK = "\ufeff"
KEYS = ["file_name", "received_at", "line_no"]


@dataclass(frozen=True)
class Layout:
    """A delivered file layout: its source name, file-name prefix and declared schema."""

    source: str
    prefix: str
    schema: object

    @property
    def header(self) -> str:
        return ",".join(self.schema.fieldNames())

    @property
    def width(self) -> int:
        return len(self.schema.fields)


HOTEL_LAYOUT = Layout("hotel", HOTEL_PREFIX, HOTEL_SCHEMA)
RESERVATION_LAYOUT = Layout("reservations", RESERVATION_PREFIX, RESERVATION_SCHEMA)
LAYOUTS = (HOTEL_LAYOUT, RESERVATION_LAYOUT)


def source_of(file_name: Column) -> Column:
    """'hotel' or 'reservations' from the file-name prefix; NULL for other files."""
    expr = None
    for layout in LAYOUTS:
        cond = file_name.startswith(layout.prefix)
        expr = F.when(cond, F.lit(layout.source)) if expr is None else expr.when(cond, F.lit(layout.source))
    return expr


def business_date(file_name: Column) -> Column:
    """The YYYY-MM-DD business date in a delivered file's name, before its six-digit number."""
    text = F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})-\d+\.csv$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def strip_return(line: Column) -> Column:
    """Line text with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_line(line: Column, line_no: Column) -> Column:
    """Line text with one trailing carriage return removed, and a leading byte-order mark
    removed from line 1 (the header)."""
    no_cr = strip_return(line)
    return F.when(
        (line_no == 1) & no_cr.startswith(BYTE_ORDER_MARK), F.substring(no_cr, 2, 1 << 30)
    ).otherwise(no_cr)


#: A comma outside double quotes, and the field after it. An open quote reaches to the end.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'


def split_fields(text: Column) -> Column:
    """The line's fields as an array: commas inside double quotes do not split; the text is
    otherwise kept exactly."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) as text without enclosing quotes, NULL when empty or absent."""
    return F.nullif(F.regexp_replace(F.get(fields, F.lit(i)), r'(?s)\A"(.*)"\z', "$1"), F.lit(""))


def _numeric_ok(layout: Layout, fields: Column) -> Column:
    ok = F.lit(True)
    for i, f in enumerate(layout.schema.fields):
        value = field(fields, i)
        t = f.dataType.simpleString()
        if t == "int":
            ok = ok & (value.isNull() | is_int32_text(value))
        elif t == "double":
            ok = ok & (value.isNull() | is_decimal_text(value))
    return ok


def _reason(layout: Layout, text: Column, count: Column, fields: Column) -> Column:
    return (
        F.when(text == "", F.lit("empty"))
        .when(text == F.lit(layout.header), F.lit("header"))
        .when(count != layout.width, F.lit("field_count"))
        .when(~_numeric_ok(layout, fields), F.lit("bad_value"))
    )


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with exact repeats removed (rows equal in file name, line number and receipt
    time are copies), with ``source``, cleaned ``text``, parsed ``fields`` and ``reason``:
    NULL for headers and well-formed data lines, else the first of 'empty', 'header',
    'field_count', 'bad_value'.

    Lines are parsed before the deduplicating aggregate, which then passes the parsed values
    on: the parse runs once per line, however often later steps refer to the fields. The
    aggregate is partial on the map side, so a file loaded twice collapses before the shuffle,
    and its key includes the line number, so one large file spreads over many tasks. (A
    ``distinct`` over all columns would let Catalyst push later filters on ``reason`` below the
    aggregate and parse every line again for each field reference.)"""
    source = source_of(F.col("file_name"))
    text = strip_line(F.col("line"), F.col("line_no"))
    parsed = feed.select(
        *KEYS, "line", source.alias("source"), text.alias("text")
    ).withColumn("fields", split_fields(F.col("text")))
    reason = F.lit(None).cast("string")
    for layout in LAYOUTS:
        reason = F.when(
            (F.col("source") == layout.source) & (F.col("line_no") > 1),
            _reason(layout, F.col("text"), F.size("fields"), F.col("fields")),
        ).otherwise(reason)
    classified = parsed.withColumn("reason", reason)
    return classified.dropDuplicates(KEYS)


def classify(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data lines (line_no > 1) of one layout, with their ``fields`` and ``reason``."""
    return lines.where((F.col("source") == layout.source) & (F.col("line_no") > 1))


def typed_rows(classified: DataFrame, layout: Layout, lineage: bool = True, with_line: bool = False) -> DataFrame:
    """Well-formed lines as rows of the layout's declared schema (no inference pass), after the
    lineage columns when ``lineage``, followed by the cleaned text as ``line`` when
    ``with_line``."""
    good = classified.where((F.col("line_no") > 1) & F.col("reason").isNull())
    cols = [field(F.col("fields"), i).cast(f.dataType).alias(f.name) for i, f in enumerate(layout.schema.fields)]
    lineage_cols = [F.col(k) for k in KEYS] if lineage else []
    line_cols = [F.col("text").alias("line")] if with_line else []
    return good.select(*lineage_cols, *cols, *line_cols)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed data line of every delivery, with the reason it was rejected."""
    frames = [
        classify(lines, layout)
        .where(F.col("reason").isNotNull())
        .select("file_name", "received_at", "line_no", F.col("text").alias("line"), "reason")
        for layout in LAYOUTS
    ]
    return frames[0].unionByName(frames[1])


def current_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, received_at) of each file's latest delivery; earlier ones are superseded."""
    return lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))


def current_lines(lines: DataFrame, salts: int = 32) -> DataFrame:
    """Lines (raw or parsed) of each file's latest delivery only. The join to the per-file latest receipt time
    is salted on the line number, so a file holding a large share of all lines is spread over
    ``salts`` tasks."""
    return salted_join(
        lines, current_deliveries(lines), on=["file_name", "received_at"],
        spread_by=[F.col("line_no")], salts=salts, how="left_semi",
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """Header columns of every delivery: source, file_name, received_at, position (1-based) and
    column_name, from line 1 split at commas."""
    headers = lines.where((F.col("line_no") == 1) & F.col("source").isNotNull())
    return headers.select(
        "source", "file_name", "received_at", F.posexplode(F.split(F.col("text"), ",", -1)).alias("pos", "column_name")
    ).select("source", "file_name", "received_at", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def inferred_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per header column of the layout: the narrowest type all non-NULL values of well-formed
    lines fit, 'int', then 'bigint', then 'double', else 'string' (also when all are NULL), as
    a headered CSV read with type inference would. One wide aggregate, no explode."""
    good = classify(lines, layout).where(F.col("reason").isNull())
    aggs = []
    for i in range(layout.width):
        v = field(F.col("fields"), i)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~is_int32_text(v)).alias(f"ni{i}"),
            F.count_if(v.isNotNull() & ~is_int64_text(v)).alias(f"nl{i}"),
            F.count_if(v.isNotNull() & ~is_decimal_text(v)).alias(f"nd{i}"),
        ]
    stats = good.agg(*aggs)
    entries = []
    for i, name in enumerate(layout.schema.fieldNames()):
        kind = (
            F.when(F.col(f"n{i}") == 0, "string")
            .when(F.col(f"ni{i}") == 0, "int")
            .when(F.col(f"nl{i}") == 0, "bigint")
            .when(F.col(f"nd{i}") == 0, "double")
            .otherwise("string")
        )
        entries.append(
            F.struct(
                F.lit(layout.source).alias("source"),
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("column_name"),
                kind.alias("inferred_type"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))
