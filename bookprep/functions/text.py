"""Text normalisation for matching guests and countries across differently written values."""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Characters whose Unicode case folding differs from their lower case, derived from the
    Unicode database: one-to-one replacements and one-to-many expansions (e.g. sharp s to ss)."""
    single_from, single_to, expand = [], [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        low = ch.lower()
        folded = ch.casefold()
        if len(low) != 1 or low == folded or low in single_from:
            continue
        if any(low == src for src, _ in expand):
            continue
        if len(folded) == 1:
            single_from.append(low)
            single_to.append(folded)
        else:
            expand.append((low, folded))
    return "".join(single_from), "".join(single_to), tuple(expand)


def casefold(text: Column) -> Column:
    """Unicode case folding: lower case, then the folding exceptions (sharp s to 'ss', final sigma
    to sigma, ...). ASCII-only values take the fast lower-case path."""
    single_from, single_to, expand = _fold_tables()
    low = F.lower(text)
    folded = F.translate(low, single_from, single_to)
    for src, dst in expand:
        folded = F.replace(folded, F.lit(src), F.lit(dst))
    return F.when(text.rlike(r"^[\x00-\x7F]*$"), low).otherwise(folded)


def normalise_email(email: Column) -> Column:
    """Guest mailbox for matching: surrounding white space removed, Unicode case-folded."""
    return casefold(strip_whitespace(email))


def normalise_country(country: Column) -> Column:
    """Country code for grouping: surrounding white space removed, upper-cased."""
    return F.upper(strip_whitespace(country))


def email_domain(normalised_email: Column) -> Column:
    """Text after the last '@'; NULL when the email is NULL or has no '@'."""
    return F.when(
        normalised_email.contains("@"), F.substring_index(normalised_email, "@", -1)
    )


INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_int32_text(text: Column) -> Column:
    """Text is an optionally signed decimal integer within the 32-bit range."""
    return text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull()


def is_int64_text(text: Column) -> Column:
    """Text is an optionally signed decimal integer within the 64-bit range."""
    return text.rlike(INT_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """Text is a plain decimal number such as 12, -3.5 or .25."""
    return text.rlike(DECIMAL_PATTERN)
