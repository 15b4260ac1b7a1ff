"""Semantics on small invented tables: fan-out, keep-first, singletons, strict text, response codes.

All names, channels and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from airtime.plans import changes, normalize, responses
from airtime.sources import schemas
from airtime.sources.tables import TableSet

DAY = dt.date(2026, 3, 10)
LOADED = dt.datetime(2026, 3, 10, 6, 0)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def _raw(seq, teams, comp="Cup", sport="Basketball", channel="ch-a", date="12 March", time="7:00PM", day=DAY):
    return Row(snapshot_date=day, seq=seq, date=date, time=time, sport=sport, teams=teams, comp=comp,
               channel=channel, loaded_at=LOADED)


@pytest.fixture()
def tables(spark, scratch_dir):
    _write(spark, scratch_dir, "channel_aliases", [
        Row(source="ch-a", target="Channel A"), Row(source="ch-a", target="Channel A HD"),
        Row(source="ch-b", target="Channel A"), Row(source="ch-b", target="Channel A"),
        Row(source="ch-x", target=None),
    ])
    _write(spark, scratch_dir, "comp_aliases", [
        Row(domain="Basketball", source="Cup", target="City Cup"),
        Row(domain="Basketball", source="Open", target=None),
        Row(domain="Football North", source="Cup", target="North Cup"),
    ])
    _write(spark, scratch_dir, "team_aliases", [
        Row(domain="Basketball", source="Reds", target="Reds BC"), Row(domain="Basketball", source="Reds", target="Reds Club"),
        Row(domain="Basketball", source="Blues", target="Blues BC"), Row(domain="Basketball", source="Ghosts", target=None),
        Row(domain="Basketball", source=" Éire  Two", target="Eire Two"), Row(domain="Basketball", source="B - C", target="B and C"),
        Row(domain="Football North", source="Reds", target="Reds FC"), Row(domain="Football North", source="Blues", target="Blues FC"),
    ])
    return TableSet(spark, scratch_dir)


def _normalized(spark, tables, raw_rows):
    _write(spark, tables.root, "raw_listings", raw_rows)
    rows = [(r.domain, r.channel, r.comp, r.ht, r.at, r.date.isoformat(), r.seq, r.time)
            for r in normalize.normalize_listings(TableSet(spark, tables.root)).collect()]
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_alias_fan_out_and_keep_first(spark, tables):
    got = _normalized(spark, tables, [
        _raw(1, "Reds - Blues"),                          # two home targets, two channel targets
        _raw(2, "Reds - Blues", channel="ch-b"),          # another slug of the same channel: kept by seq
        _raw(3, "Reds vs. Blues", date="14 March"),       # a later game of the series: hidden
        _raw(4, "Reds - Ghosts"),                         # null team target: dropped
        _raw(5, "Reds - Blues", comp="Open"),             # null competition target: kept
        _raw(6, "Reds"),                                  # no separator: dropped
        _raw(7, "Reds - Blues", sport="Football (W)"),    # Football domain by label
        _raw(8, "Reds - Blues", channel="ch-x"),          # channel with a null target: dropped
    ])
    assert got == [
        ("Basketball", "Channel A", None, "Reds BC", "Blues BC", "2026-03-12", 5, "7:00PM"),
        ("Basketball", "Channel A", None, "Reds Club", "Blues BC", "2026-03-12", 5, "7:00PM"),
        ("Basketball", "Channel A", "City Cup", "Reds BC", "Blues BC", "2026-03-12", 1, "7:00PM"),
        ("Basketball", "Channel A", "City Cup", "Reds Club", "Blues BC", "2026-03-12", 1, "7:00PM"),
        ("Basketball", "Channel A HD", None, "Reds BC", "Blues BC", "2026-03-12", 5, "7:00PM"),
        ("Basketball", "Channel A HD", None, "Reds Club", "Blues BC", "2026-03-12", 5, "7:00PM"),
        ("Basketball", "Channel A HD", "City Cup", "Reds BC", "Blues BC", "2026-03-12", 1, "7:00PM"),
        ("Basketball", "Channel A HD", "City Cup", "Reds Club", "Blues BC", "2026-03-12", 1, "7:00PM"),
        ("Football North", "Channel A", "North Cup", "Reds FC", "Blues FC", "2026-03-12", 7, "7:00PM"),
        ("Football North", "Channel A HD", "North Cup", "Reds FC", "Blues FC", "2026-03-12", 7, "7:00PM"),
    ]


def test_text_is_exact_and_bad_texts_are_quarantined(spark, tables):
    got = _normalized(spark, tables, [
        _raw(1, " Éire  Two - B - C", time="0:00"),          # spaces and accents kept; away is "B - C"
        _raw(2, "Reds - Blues", time="12:00AM", comp="Cup"),  # midnight, 12-hour
        _raw(3, "Reds - Blues", date="12 march"),             # month case as written: quarantined
        _raw(4, "Reds - Blues", time="TBA"),                  # quarantined
        _raw(5, "reds - Blues"),                              # unknown spelling: dropped
    ])
    assert [(g[3], g[4], g[7]) for g in got if g[2] == "City Cup" and g[1] == "Channel A"] == [
        ("Eire Two", "B and C", "0:00"), ("Reds BC", "Blues BC", "12:00AM"), ("Reds Club", "Blues BC", "12:00AM")]


def _snap(day, ht, date, time="7:00PM", seq=1, domain="Basketball"):
    return Row(domain=domain, snapshot_date=day, seq=seq, date=date, time=time, sport="Basketball",
               channel="Channel A", comp="City Cup", ht=ht, at="Blues BC")


def test_changes_are_singletons_of_three_days(spark):
    d = dt.date(2026, 3, 10)
    match = dt.date(2026, 3, 20)
    rows = [
        _snap(d - dt.timedelta(days=1), "Gone", match),                                   # vanished
        _snap(d - dt.timedelta(days=2), "Skip", match), _snap(d, "Skip", match),          # D-2 and D: not a change
        _snap(d - dt.timedelta(days=1), "Moved", match, "7:00PM"), _snap(d, "Moved", match, "8:00PM"),  # time only
        _snap(d, "New", match), _snap(d, "Twice", match), _snap(d, "Twice", match),       # repeated row: not a change
        _snap(d, "Past", d - dt.timedelta(days=1)),                                       # match already played
        _snap(d - dt.timedelta(days=3), "Old", match),                                    # outside the window
    ]
    df = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    got = sorted((r.ht, r.change) for r in changes.detect_changes(df, d).collect())
    assert got == [("Gone", "vanished"), ("New", "new")]
    with pytest.raises(ValueError):
        changes.snapshot_history(df.where(df.snapshot_date != d - dt.timedelta(days=1)), d, strict=True)
    assert changes.snapshot_history(df, d, strict=True).count() == 9


def test_response_error_codes(spark):
    # Invented lookup responses: null event, no key, an HTML error page, an empty list, a partial list.
    bodies = ['{"event":null}', "{}", "<html>503</html>", '{"event":[]}',
              '{"event":[{"idEvent":"1","strPostponed":"no"},{"idEvent":"2"}]}', '{"event":"x"}', "[1]"]
    df = spark.createDataFrame([(f"k{i}", b, LOADED) for i, b in enumerate(bodies)], schemas.RESPONSES)
    got = [(r.error_code, r.events) for r in responses.lookup_errors(df).orderBy("lookup_key").collect()]
    assert got == [("T", None), ("K", None), ("J", None), (None, 0), ("K", 2), ("T", None), ("K", None)]
    events = sorted((r.lookup_key, r.pos, r.id_event, r.postponed) for r in responses.response_events(df).collect())
    assert events == [("k4", 0, "1", "no"), ("k4", 1, "2", None)]


def test_strict_dates_fail_loudly(spark, tables):
    _write(spark, tables.root, "raw_listings", [_raw(1, "Reds - Blues"), _raw(2, "Reds - Blues", date="TBC")])
    fresh = TableSet(spark, tables.root)
    assert normalize.normalize_listings(fresh).count() == 4
    with pytest.raises(Exception, match="unparseable listing date: TBC"):
        normalize.normalize_listings(fresh, strict_dates=True).collect()
