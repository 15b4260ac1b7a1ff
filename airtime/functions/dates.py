"""Parsing of the guide's date and time texts.

Guide dates carry no year (``"2 March"``, ``"2 Mar"``); the year is a job
parameter.  Times are either 12-hour (``"7:00PM"``) or 24-hour (``"19:00"``).
Text that does not match exactly, including surrounding white space, fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, full and three-letter, in calendar order.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Java regular expressions; \z anchors at the very end, so a trailing newline fails.
DATE_SHAPE = r"^[0-9]{1,2} [A-Z][a-z]+\z"
TIME_12H_PATTERN = r"^(0?[1-9]|1[0-2]):[0-5][0-9](AM|PM)\z"
TIME_24H_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_numbers() -> Column:
    """Month name (full or three-letter) to month number."""
    pairs = []
    for number, (full, short) in enumerate(zip(MONTHS, MONTH_ABBREVIATIONS), start=1):
        pairs += [F.lit(full), F.lit(number)] + ([F.lit(short), F.lit(number)] if short != full else [])
    return F.create_map(*pairs)


def listing_date(text: Column | str, year: int) -> Column:
    """The match date of a ``d MMMM`` or ``d MMM`` text in ``year``; null when it is not a valid day.

    The shape check keeps the month's case as written; the month is looked up
    by name and the date built from numbers, so days that do not exist in
    that year (31 April, 29 February 2026) give null.
    """
    t = _col(text)
    month = F.try_element_at(_month_numbers(), F.substring_index(t, " ", -1))
    day = F.substring_index(t, " ", 1).try_cast("int")
    built = F.try_make_timestamp_ntz(F.lit(year), month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(DATE_SHAPE), F.to_date(built))


def valid_time(text: Column | str) -> Column:
    """True when the text is an ``h:mma`` or ``H:mm`` time of day; null for null text."""
    t = _col(text)
    return t.rlike(TIME_12H_PATTERN) | t.rlike(TIME_24H_PATTERN)


def listing_date_or_fail(text: Column | str, year: int) -> Column:
    """Like ``listing_date``, but a text that does not parse fails the job, naming the text."""
    t = _col(text)
    parsed = listing_date(t, year)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable listing date: "), t))).otherwise(parsed)
