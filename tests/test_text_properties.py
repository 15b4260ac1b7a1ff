"""Text rules against plain-Python versions, on generated texts with odd spacing and case."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtime.functions.dates import MONTH_ABBREVIATIONS, MONTHS, listing_date, valid_time
from airtime.functions.text import split_teams

MONTH_WORDS = MONTHS + MONTH_ABBREVIATIONS + ["march", "MAR", "Sept", "Mayy", ""]
DATE_TEXT = st.builds(lambda pad, day, sep, month, tail: f"{pad}{day}{sep}{month}{tail}",
                      st.sampled_from(["", " "]), st.sampled_from(["1", "05", "29", "30", "31", "0", "32", "x"]),
                      st.sampled_from([" ", "  ", ""]), st.sampled_from(MONTH_WORDS), st.sampled_from(["", " ", "\n"]))
TIME_TEXT = st.builds(lambda h, m, suffix: f"{h}:{m}{suffix}",
                      st.sampled_from(["0", "00", "7", "07", "12", "13", "23", "24", " 7"]),
                      st.sampled_from(["00", "59", "60", "5"]), st.sampled_from(["", "AM", "PM", "pm", " PM"]))
TEAMS_TEXT = st.lists(st.sampled_from(["A", " B", "C ", " - ", " vs. ", "-", " vs ", "é"]), max_size=6).map("".join)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_date(text: str, year: int = 2026):
    m = re.fullmatch(r"([0-9]{1,2}) ([A-Z][a-z]+)", text)
    if not m or m.group(2) not in MONTHS + MONTH_ABBREVIATIONS:
        return None
    month = (MONTHS.index(m.group(2)) if m.group(2) in MONTHS else MONTH_ABBREVIATIONS.index(m.group(2))) + 1
    try:
        return dt.date(year, month, int(m.group(1)))
    except ValueError:
        return None


def expected_time(text: str) -> bool:
    return bool(re.fullmatch(r"(0?[1-9]|1[0-2]):[0-5][0-9](AM|PM)", text)
                or re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]", text))


def expected_teams(text: str):
    t = text.replace(" vs. ", " - ")
    home, sep, away = t.partition(" - ")
    return home, (away if sep else None)


@SETTINGS
@given(texts=st.lists(DATE_TEXT, min_size=1, max_size=30))
def test_listing_date(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(listing_date("t", 2026)).collect()] == [expected_date(t) for t in texts]


@SETTINGS
@given(texts=st.lists(TIME_TEXT, min_size=1, max_size=30))
def test_valid_time(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(valid_time("t")).collect()] == [expected_time(t) for t in texts]


@SETTINGS
@given(texts=st.lists(TEAMS_TEXT, min_size=1, max_size=30))
def test_split_teams(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ht, at = split_teams("t")
    assert [tuple(r) for r in df.select(ht, at).collect()] == [expected_teams(t) for t in texts]
