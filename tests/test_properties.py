"""Deduplication against a brute-force version, on random rows and random partitionings."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtime.operators.dedupe import keep_first, keep_singletons, repeated_rows
from airtime.plans.changes import backfill_changes
from airtime.sources import schemas

KEY = st.sampled_from(["a", "b", " a", None])
ROW = st.tuples(KEY, KEY, st.integers(0, 3), st.integers(0, 5), st.sampled_from(["x", "y", None]))
SCHEMA = "k1 string, k2 string, d int, s int, v string"


def _frame(spark, rows, parts):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=25), parts=st.integers(1, 5))
def test_keep_first_matches_brute_force(spark, rows, parts):
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or (r[2], r[3], r[4] is not None, r[4] or "") < (best[key][2], best[key][3], best[key][4] is not None, best[key][4] or ""):
            best[key] = r
    got = [tuple(r) for r in keep_first(_frame(spark, rows, parts), ["k1", "k2"], ["d", "s", "v"]).collect()]
    assert _sorted(got) == _sorted(best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=25), parts=st.integers(1, 5))
def test_singletons_and_repeats_match_brute_force(spark, rows, parts):
    df = _frame(spark, rows, parts)
    counts = collections.Counter((r[0], r[1]) for r in rows)
    expected = [r for r in rows if counts[(r[0], r[1])] == 1]
    assert _sorted(tuple(r) for r in keep_singletons(df, ["k1", "k2"]).collect()) == _sorted(expected)
    copies = collections.Counter(rows)
    expected_repeats = [(*r, n) for r, n in copies.items() if n >= 2]
    assert _sorted(tuple(r) for r in repeated_rows(df).collect()) == _sorted(expected_repeats)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 7), st.integers(0, 9), st.sampled_from(["Cup", None])), max_size=25),
       days=st.integers(1, 4))
def test_backfill_matches_brute_force(spark, rows, days):
    start = dt.date(2026, 2, 1)
    stored = [("Golf", start + dt.timedelta(days=seen), seq, start + dt.timedelta(days=match), "19:00", "Golf", "one", comp, "A", "B")
              for seq, (seen, match, comp) in enumerate(rows)]
    expected = []
    for run in (start + dt.timedelta(days=k) for k in range(max((r[0] for r in rows), default=-1) + 1)):
        window = [r for r in stored if 0 <= (run - r[1]).days < days and r[3] >= run]
        counts = collections.Counter((r[3], r[7]) for r in window)
        expected += [(*r, run, "new" if r[1] == run else "vanished") for r in window if counts[(r[3], r[7])] == 1]
    found = backfill_changes(spark.createDataFrame(stored, schemas.SNAPSHOTS), days).collect()
    assert _sorted(tuple(r) for r in found) == _sorted(expected)
