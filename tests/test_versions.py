"""Listing versions: hand-worked periods, and every stored day rebuilt from them."""

from __future__ import annotations

import datetime as dt

from airtime.plans import versions
from airtime.sources import schemas
from airtime.sources.tables import TableSet


def _day(n: int) -> dt.date:
    return dt.date(2026, 2, n)


def _row(domain: str, day: int, ht: str, time: str = "7:00PM", comp: str | None = "Cup", seq: int = 0) -> tuple:
    return (domain, _day(day), seq, _day(20), time, domain, "One", comp, ht, "B")


def test_periods_follow_the_domains_own_days(spark):
    # Made up: Golf has no snapshot on day 3, Chess has.
    rows = [_row("Golf", d, "A") for d in (1, 2, 4, 5)] + [_row("Golf", d, "C", comp=None) for d in (1, 4)]
    rows += [_row("Golf", 2, "A", seq=9), _row("Golf", 4, "A", time="8:00PM"), _row("Chess", 1, "A"), _row("Chess", 2, "Z"),
             _row("Chess", 3, "A")]
    found = versions.listing_versions(spark.createDataFrame(rows, schemas.SNAPSHOTS)).collect()
    assert sorted((r.domain, r.ht, r.time, r.valid_from.day, r.valid_to.day, r.days) for r in found) == [
        ("Chess", "A", "7:00PM", 1, 1, 1), ("Chess", "A", "7:00PM", 3, 3, 1), ("Chess", "Z", "7:00PM", 2, 2, 1),
        ("Golf", "A", "7:00PM", 1, 5, 4), ("Golf", "A", "8:00PM", 4, 4, 1),
        ("Golf", "C", "7:00PM", 1, 1, 1), ("Golf", "C", "7:00PM", 4, 4, 1)]


def test_every_stored_day_can_be_rebuilt(spark, odd_dir, scratch_dir):
    snapshots = TableSet(spark, odd_dir).snapshots
    stored = versions.write_listing_versions(snapshots, f"{scratch_dir}/versions")
    rebuilt = versions.rebuild_days(stored, versions.stored_days(snapshots))
    expected = snapshots.select(*versions.VERSION_COLUMNS, "snapshot_date").distinct()
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
