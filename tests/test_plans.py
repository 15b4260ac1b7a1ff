"""Physical plan checks: small sides broadcast, filters reach the scan, no Python in the hot path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from airtime.plans import changes, normalize
from airtime.sources.tables import TableSet


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_normalisation_joins_are_map_side(spark, sf_dir):
    plan = _plan(normalize.normalize_listings(TableSet(spark, sf_dir)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_normalisation_parses_each_listing_once(spark, sf_dir):
    plan = normalize.normalize_listings(TableSet(spark, sf_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") == 1


def test_change_window_prunes_the_scan(spark, sf_dir):
    plan = _plan(changes.detect_changes(TableSet(spark, sf_dir).read("snapshots"), dt.date(2026, 2, 28)))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(snapshot_date" in plan
    assert "Window" not in plan


def test_backfill_shuffles_rows_as_stored(spark, sf_dir):
    plan = _plan(changes.backfill_changes(TableSet(spark, sf_dir).read("snapshots")))
    # Rows multiply by run date only after the shuffle, and nothing is sorted before it.
    assert plan.index("Generate") < plan.index("Window") < plan.index("Exchange hashpartitioning")
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning"):]


def test_change_counts_carry_only_what_they_count(spark, sf_dir):
    found = changes.backfill_changes(TableSet(spark, sf_dir).read("snapshots"))
    plan = _plan(changes.change_counts(found, "domain"))
    assert "SortAggregate" not in plan
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line and "channel" in line)
    assert "sport" not in scan and "seq" not in scan
