"""A plain-Python reading of the feed rules, used as the brute-force check of the Spark jobs."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

HOTEL = ("hotel", "hotel-booking-", [
    ("hotel", "s"), ("booking_status", "i"), ("lead_time", "i"), ("arrival_year", "i"), ("arrival_month", "s"),
    ("arrival_date_week_number", "i"), ("arrival_date_day_of_month", "i"), ("stays_in_weekend_nights", "i"),
    ("stays_in_week_nights", "i"), ("market_segment_type", "s"), ("country", "s"), ("avg_price_per_room", "d"),
    ("email", "s"),
])
RESERVATIONS = ("reservations", "customer-reservations-", [
    ("Booking_ID", "s"), ("stays_in_weekend_nights", "i"), ("stays_in_week_nights", "i"), ("lead_time", "i"),
    ("arrival_year", "i"), ("arrival_month", "i"), ("arrival_date", "i"), ("market_segment_type", "s"),
    ("avg_price_per_room", "d"), ("booking_status", "s"),
])
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def rows(path):
    table = pq.read_table(path).to_pylist()
    seen = {}
    for r in table:
        ts = r["received_at"].replace(tzinfo=None)
        seen[(r["file_name"], ts, r["line_no"])] = r["line"]
    return seen


def clean_text(line, line_no):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    return text


def split(text):
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        out.append(f if f != "" else None)
    return out


def judge(text, layout):
    _, _, cols = layout
    header = ",".join(c for c, _ in cols)
    if text == "":
        return "empty", None
    if text == header:
        return "header", None
    fields = split(text)
    if len(fields) != len(cols):
        return "field_count", None
    typed = []
    for value, (_, kind) in zip(fields, cols):
        if value is None:
            typed.append(None)
        elif kind == "i":
            if not INT.fullmatch(value) or not -(2**31) <= int(value) < 2**31:
                return "bad_value", None
            typed.append(int(value))
        elif kind == "d":
            if not DEC.fullmatch(value):
                return "bad_value", None
            typed.append(float(value))
        else:
            typed.append(value)
    return None, tuple(typed)


def parse(path, layout):
    """(good rows keyed by feed key, quarantined reasons keyed by feed key)."""
    good, bad = {}, {}
    for (name, ts, line_no), line in rows(path).items():
        if not name.startswith(layout[1]) or line_no <= 1:
            continue
        reason, typed = judge(clean_text(line, line_no), layout)
        if reason:
            bad[(name, ts, line_no)] = reason
        else:
            good[(name, ts, line_no)] = typed
    return good, bad


def current(path):
    """Keys of well-formed lines of each file's latest delivery, both layouts."""
    all_rows = rows(path)
    latest = {}
    for name, ts, _ in all_rows:
        latest[name] = max(latest.get(name, ts), ts)
    keys = set()
    for layout in (HOTEL, RESERVATIONS):
        good, _ = parse(path, layout)
        keys |= {k for k in good if latest[k[0]] == k[1]}
    return keys
