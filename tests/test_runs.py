"""Jobs that write tables: reruns change nothing, stops resume, stored results equal the stated ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airtime.plans import daily, reconcile, store
from airtime.plans.runs import finished_runs
from airtime.sources import schemas
from airtime.sources.store import overwrite_days, read_or_empty
from airtime.sources.tables import TableSet
from airtime.streaming.outcomes import run_reconcile_days


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _tables(spark, root):
    names = [name for name in sorted(os.listdir(root)) if name != "finished"]
    return {name: _rows(spark.read.parquet(os.path.join(root, name))) for name in names}


def test_overwrite_days_replaces_whole_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    schema = "k string, snapshot_date date"
    overwrite_days(spark.createDataFrame([("a", d1), ("b", d2)], schema), path, "snapshot_date", [d1, d2], ["k"])
    # Recomputing day 1 to nothing empties it; day 2 is untouched.
    overwrite_days(spark.createDataFrame([], schema), path, "snapshot_date", [d1], ["k"])
    assert _rows(spark.read.parquet(path).select("k", "snapshot_date")) == [("b", d2)]
    overwrite_days(spark.createDataFrame([("c", d1)], schema), path, "snapshot_date", [d1], ["k"])
    assert _rows(spark.read.parquet(path).select("k", "snapshot_date")) == [("b", d2), ("c", d1)]


def test_daily_refresh_rerun_changes_nothing(spark, sf_dir, scratch_dir):
    tables = TableSet(spark, sf_dir)
    first = daily.run_daily_refresh(tables, scratch_dir)
    assert _rows(first) == _rows(daily.daily_refresh(tables))
    added = first.where(F.col("outcome") == "added").count()
    assert added > 0
    before = _tables(spark, scratch_dir)
    daily.run_daily_refresh(tables, scratch_dir)
    assert _tables(spark, scratch_dir) == before
    assert len(before["broadcasts_added"]) == added == len(before["added_log"])


def test_files_of_a_day_are_sorted_in_name_order(spark, scratch_dir):
    import pyarrow.parquet as pq

    day = dt.date(2026, 1, 1)
    rows = spark.range(0, 3000, 1, 7).select(F.hash("id").alias("k"), F.lit(day).alias("snapshot_date"))
    path = os.path.join(scratch_dir, "t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    try:
        overwrite_days(rows, path, "snapshot_date", [day], ["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    folder = os.path.join(path, "snapshot_date=2026-01-01")
    files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    found = [k for name in files for k in pq.ParquetFile(os.path.join(folder, name)).read()["k"].to_pylist()]
    assert 1 < len(files) < 8
    assert found == sorted(found)
    assert len(found) == 3000


def test_catch_up_equals_daily_runs_and_parses_pages_once(spark, sf_dir, scratch_dir, monkeypatch):
    tables, parsed, extract = TableSet(spark, sf_dir), [], daily.extract_listings

    def counted(tables, pages):
        parsed.extend(row.page_id for row in pages.select("page_id").collect())
        return extract(tables, pages=pages)

    monkeypatch.setattr(daily, "extract_listings", counted)
    dates = daily.catch_up_dates(tables)
    assert len(dates) > 3
    daily.run_catch_up(tables, scratch_dir, stop_after=2)
    assert finished_runs(spark, scratch_dir) == set(dates[:2])
    result = daily.run_catch_up(tables, scratch_dir)
    assert finished_runs(spark, scratch_dir) == set(dates)
    assert len(parsed) == len(set(parsed))

    # The same runs one after another, each with the broadcasts of those before it.
    monkeypatch.setattr(daily, "extract_listings", extract)
    attached, expected = tables.broadcasts.select("id_event", "channel"), []
    for day in dates[:4]:
        rows = _rows(daily.daily_refresh(tables, day, attached))
        expected += rows
        added = [(row[-2], row[6]) for row in rows if row[-1] == "added"]
        attached = attached.unionByName(spark.createDataFrame(added, "id_event string, channel string"))
    assert _rows(result.where(F.col("run_date") <= dates[3])) == sorted(expected, key=repr)
    pairs = [(row.id_event, row.channel) for row in result.where(F.col("outcome") == "added").collect()]
    assert len(pairs) == len(set(pairs)) > 0

    before = _tables(spark, scratch_dir)
    written = {folder: os.stat(os.path.join(scratch_dir, folder)).st_mtime_ns for folder in before}
    daily.run_catch_up(tables, scratch_dir)
    assert _tables(spark, scratch_dir) == before
    assert written == {folder: os.stat(os.path.join(scratch_dir, folder)).st_mtime_ns for folder in before}


def test_day_by_day_runs_resume_and_match_one_job(spark, sf_dir, scratch_dir):
    tables = TableSet(spark, sf_dir)
    first, last = dt.date(2026, 2, 11), dt.date(2026, 2, 20)
    run_reconcile_days(tables, scratch_dir, first, last, stop_after=3)
    assert finished_runs(spark, scratch_dir) == {first + dt.timedelta(days=k) for k in range(3)}
    resumed = run_reconcile_days(tables, scratch_dir, first, last)
    assert _rows(resumed) == _rows(reconcile.reconcile_run_dates(tables, first, last))
    pairs = resumed.where(F.col("outcome") == "added").groupBy("id_event", "channel").count()
    assert pairs.where(F.col("count") > 1).count() == 0


def test_snapshot_upsert_replaces_raw_days_only(spark, sf_dir, scratch_dir):
    tables = TableSet(spark, sf_dir)
    path = os.path.join(scratch_dir, "snapshots")
    store.load_snapshot_store(tables.snapshots, path)
    merged = _rows(store.upsert_snapshot_days(tables, path))
    assert merged == _rows(store.merged_snapshot_store(tables))
    assert _rows(store.upsert_snapshot_days(tables, path)) == merged


def test_legacy_change_set_is_its_own_table(spark, sf_dir, scratch_dir):
    from airtime.plans import legacy

    tables = TableSet(spark, sf_dir)
    saved = _rows(legacy.run_legacy_changes(tables, scratch_dir))
    assert saved == _rows(legacy.legacy_changes(tables))
    assert sorted(os.listdir(scratch_dir)) == ["legacy_changes"]
    assert _rows(legacy.run_legacy_changes(tables, scratch_dir)) == saved


def test_normalize_run_writes_quarantine_and_whole_days(spark, sf_dir, scratch_dir):
    from airtime.plans import raw as raw_plans

    tables = TableSet(spark, sf_dir)
    snaps = _rows(store.run_normalize_days(tables, scratch_dir))
    assert snaps == _rows(store.normalize_listings(tables))
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    expected = raw_plans.raw_quarantine(tables.raw_listings)
    assert _rows(quarantined.select("snapshot_date", "seq", "reason")) == _rows(expected)
    before = _tables(spark, scratch_dir)
    store.run_normalize_days(tables, scratch_dir)
    assert _tables(spark, scratch_dir) == before
    # Each written file lists its rows by domain, then date, comp and ht with nulls last.
    import pyarrow.parquet as pq

    def key(row):
        return tuple((v is None, v) for v in (row["domain"], row["date"], row["comp"], row["ht"]))

    for folder, _, names in os.walk(os.path.join(scratch_dir, "snapshots")):
        for name in names:
            if name.endswith(".parquet"):
                rows = pq.read_table(os.path.join(folder, name)).to_pylist()
                assert [key(r) for r in rows] == sorted(key(r) for r in rows)
