"""Recoding of the sources' status and month codes into the merged layout's values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookprep.functions.text import strip_whitespace

# Full English month names, January to December; the hotel system writes months this way.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

CANCELED = "Canceled"
NOT_CANCELED = "Not_Canceled"


def _month_map(keys) -> Column:
    pairs = []
    for number, key in keys:
        pairs += [F.lit(key), F.lit(number)]
    return F.create_map(*pairs)


def month_name_to_number(month: Column, default: int | None = 0) -> Column:
    """Exact, case-sensitive, untrimmed full month name to 1-12; anything else, NULL included, to
    ``default`` (0 keeps the merged layout's marker for an unrecognised month)."""
    lookup = F.try_element_at(_month_map(enumerate(MONTH_NAMES, start=1)), month)
    if default is None:
        return lookup.cast("int")
    return F.coalesce(lookup, F.lit(default)).cast("int")


def suggested_month(month: Column) -> Column:
    """Month number a human would read in a misspelt month: the value trimmed and lower-cased
    equals a full month name, its first three letters, or 'sept'; else NULL."""
    keys = [(n, name.lower()) for n, name in enumerate(MONTH_NAMES, start=1)]
    keys += [(n, name.lower()[:3]) for n, name in enumerate(MONTH_NAMES, start=1)]
    keys += [(9, "sept")]
    unique = {key: number for number, key in keys}
    return F.try_element_at(
        _month_map((number, key) for key, number in unique.items()), F.lower(strip_whitespace(month))
    ).cast("int")


def flag_to_label(flag: Column, zero_label: str = NOT_CANCELED, other_label: str = CANCELED) -> Column:
    """0 to ``zero_label``; every other value, NULL and codes such as 2 or -1 included, to
    ``other_label``. A NULL hotel status therefore reads as cancelled."""
    return F.when(flag == 0, F.lit(zero_label)).otherwise(F.lit(other_label))


def label_to_boolean(label: Column, true_label: str = CANCELED) -> Column:
    """True exactly when the text equals ``true_label`` (case-sensitive, untrimmed); never NULL.
    A NULL reservation status therefore reads as not cancelled."""
    return label.eqNullSafe(F.lit(true_label))
