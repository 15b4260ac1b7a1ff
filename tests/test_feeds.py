"""Streaming feeds: results equal the batch jobs whatever the batches, and a restarted feed resumes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from airtime.plans import normalize
from airtime.sources.tables import TableSet
from airtime.streaming.feeds import SnapshotFeed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_days(df, column, days, dest):
    df.where(F.to_date(column).isin(days)).coalesce(1).write.mode("overwrite").parquet(dest)


def test_snapshot_feed_resumes_and_equals_batch(spark, sf_dir, scratch_dir):
    tables = TableSet(spark, sf_dir)
    raw = tables.read("raw_listings")
    load_days = sorted(r[0] for r in raw.select(F.to_date("loaded_at")).distinct().collect())
    source = os.path.join(scratch_dir, "arrivals")
    half = len(load_days) // 2
    # The first half arrives, the feed stops; the rest arrives later, including late rows of old days.
    _write_days(raw, "loaded_at", load_days[:half], f"{source}/a")
    feed = SnapshotFeed(tables, os.path.join(scratch_dir, "state"), with_changes=True)
    feed.run(source, max_files_per_trigger=1)
    _write_days(raw, "loaded_at", load_days[half:], f"{source}/b")
    feed.run(source, max_files_per_trigger=1)
    assert _rows(feed.snapshots()) == _rows(normalize.normalize_listings(tables))
    assert feed.raw().count() == raw.count()


def test_snapshot_feed_covers_days_without_rows(spark, sf_dir, scratch_dir):
    from airtime.plans import changes

    tables = TableSet(spark, sf_dir)
    raw = tables.read("raw_listings")
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    # Two days never arrive, so their run dates have history but no rows of their own.
    gap = days[3:5]
    kept = raw.where(~F.col("snapshot_date").isin(gap))
    source = os.path.join(scratch_dir, "arrivals")
    kept.where(F.col("snapshot_date") <= days[2]).coalesce(1).write.parquet(f"{source}/a")
    feed = SnapshotFeed(tables, os.path.join(scratch_dir, "state"), with_changes=True)
    feed.run(source)
    kept.where(F.col("snapshot_date") > days[2]).coalesce(1).write.parquet(f"{source}/b")
    feed.run(source)
    history = tables.snapshots.unionByName(normalize.normalize_listings(tables, kept))
    expected = changes.backfill_changes(history).where(F.col("run_date").between(days[0], days[-1]))
    assert _rows(feed.changes()) == _rows(expected)


def test_a_load_of_many_files_is_one_batch(spark, sf_dir, scratch_dir):
    tables = TableSet(spark, sf_dir)
    raw = tables.read("raw_listings")
    source, state = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "state")
    raw.repartition(5).write.parquet(f"{source}/a")
    feed = SnapshotFeed(tables, state)
    feed.run(source)
    # However many files a load has, its days are computed once.
    assert spark.read.parquet(f"{state}/days").select("batch_id").distinct().count() == 1
    assert feed.raw().count() == raw.count()
