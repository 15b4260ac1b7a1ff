"""Suggested aliases and the re-extraction check on small invented tables, with hand-worked results."""

from __future__ import annotations

import datetime as dt
import os

from airtime.plans import suggestions
from airtime.sources import schemas
from airtime.sources.tables import TableSet

DAY = dt.date(2026, 3, 10)
MATCH = dt.date(2026, 3, 12)
LOADED = dt.datetime(2026, 3, 10, 6, 0)


def _tables(spark, root, **tables) -> TableSet:
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return TableSet(spark, root)


def _raw(seq: int, teams: str, comp: str, date: str = "12 March", sport: str = "Golf") -> tuple:
    values = {"snapshot_date": DAY, "seq": seq, "date": date, "time": "TBA", "sport": sport, "teams": teams, "comp": comp,
              "channel": "ch", "loaded_at": LOADED}
    return tuple(values[field.name] for field in schemas.RAW_LISTINGS.fields)


TEAMS = [("Golf", "Reds", "Reds FC"), ("Golf", "Blues", "Blues FC"), ("Golf", "Blues", "Blues B"), ("Golf", "TBD", None)]


def test_names_ranked_by_the_events_behind_them(spark, scratch_dir):
    next_day = MATCH + dt.timedelta(days=1)
    tables = _tables(
        spark, scratch_dir, team_aliases=TEAMS,
        comp_aliases=[("Golf", "Cup", "City Cup"), ("Golf", "Cup", "Old Cup"), ("Golf", "Open", None)],
        raw_listings=[_raw(1, "Reds - Grns", "Cup"), _raw(1, "Reds - Grns", "Cup"), _raw(2, "Grns vs. Blues", "Cup", "13 Mar"),
                      _raw(3, "Grns - Golds", "Cup"), _raw(4, "TBD - Reds", "Cup"), _raw(5, "Reds", "Cup"),
                      _raw(6, "Reds - Grns", "Open"), _raw(7, "Reds - Grns", "Cup", "someday")],
        event_catalog=[("1", "City Cup", MATCH, "Reds FC", "Greens", None), ("2", "City Cup", MATCH, "Reds FC", "Greens", "yes"),
                       ("3", "Old Cup", MATCH, "Reds FC", "Arrows", None), ("4", "City Cup", next_day, "Greens", "Blues B", None),
                       ("5", "City Cup", next_day, "Zebras", "Blues FC", None), ("6", "City Cup", MATCH, "Aces", "Reds FC", None),
                       ("7", "Other", MATCH, "Reds FC", "Nobody", None)])
    found = suggestions.alias_suggestions(tables).collect()
    assert sorted((r.domain, r.name, r["rank"], r.candidate, r.matches) for r in found) == [
        ("Golf", "Grns", 1, "Greens", 2), ("Golf", "Grns", 2, "Arrows", 1), ("Golf", "Grns", 3, "Zebras", 1),
        ("Golf", "TBD", 1, "Aces", 1)]


def test_competitions_found_by_their_teams(spark, scratch_dir):
    tables = _tables(
        spark, scratch_dir, team_aliases=TEAMS, comp_aliases=[("Golf", "Cup", "City Cup"), ("Chess", "Cup", "Chess Cup")],
        raw_listings=[_raw(1, "Reds - Blues", "Kupp"), _raw(2, "Reds - Blues", "Kupp"), _raw(3, "Blues - Reds", "Kupp", "13 March"),
                      _raw(4, "Reds - Blues", "Cup"), _raw(5, "Reds - Blues", "Kupp", sport="News"), _raw(6, "Reds - Who", "Kupp")],
        event_catalog=[("1", "City Cup", MATCH, "Reds FC", "Blues FC", None), ("2", "City Cup", MATCH, "Reds FC", "Blues B", None),
                       ("3", "New Cup", MATCH, "Reds FC", "Blues B", None), ("4", "City Cup", MATCH, "Blues FC", "Reds FC", None)])
    found = suggestions.competition_suggestions(tables).collect()
    assert sorted(tuple(r) for r in found) == [("Golf", "Kupp", "Golf", "City Cup", 2, True), ("Golf", "Kupp", "Golf", "New Cup", 1, False)]
