"""Cases past former limits: long alias chains, many pages, text around JSON, replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from airtime.operators.components import connected_components
from airtime.plans import changes, normalize, responses
from airtime.sources.tables import TableSet
from airtime.streaming.feeds import SnapshotFeed


def test_long_chain_is_one_component(spark):
    chain = [("s", f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)] + [("s", "x", "y"), ("t", "n000", "z")]
    found = connected_components(spark.createDataFrame(chain, "scope string, a string, b string"), ["scope"]).collect()
    sizes = {(r.scope, r.component): r["size"] for r in found}
    assert sizes == {("s", "n000"): 201, ("s", "x"): 2, ("t", "n000"): 2}


def test_only_whole_json_bodies_are_valid(spark):
    # Made up for the test: bodies that are broken on purpose.
    bodies = {"a": '{"event":null} trailing', "b": "503 Service Unavailable", "c": "", "d": '{"event":null,"event":[]}',
              "e": "{}", "f": '{"event":null}', "g": "1,2", "h": '1,"x":2'}
    table = spark.createDataFrame([(k, v, None) for k, v in bodies.items()], "lookup_key string, body string, fetched_at timestamp")
    codes = {r.lookup_key: r.error_code for r in responses.lookup_errors(table).collect()}
    assert codes == {"a": "J", "b": "J", "c": "J", "d": None, "e": "K", "f": "T", "g": "J", "h": "J"}


def test_replayed_batch_keeps_days_without_rows(spark, sf_dir, scratch_dir, monkeypatch):
    tables = TableSet(spark, sf_dir)
    raw = tables.read("raw_listings")
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    kept = raw.where(~F.col("snapshot_date").isin(days[3:5]))
    feed = SnapshotFeed(tables, os.path.join(scratch_dir, "state"), with_changes=True)
    feed.on_batch(kept.where(F.col("snapshot_date") <= days[2]), 0)
    later = kept.where(F.col("snapshot_date") > days[2])
    with monkeypatch.context() as stop:
        stop.setattr(feed, "_update_changes", lambda *_: None)  # the run ends after its days are noted
        feed.on_batch(later, 1)
    feed.on_batch(later, 1)
    history = tables.snapshots.unionByName(normalize.normalize_listings(tables, kept))
    expected = changes.backfill_changes(history).where(F.col("run_date").between(days[0], days[-1]))
    assert sorted(map(repr, feed.changes().collect())) == sorted(map(repr, expected.select(feed.changes().columns).collect()))


def test_audit_rows_carry_their_own_code(spark):
    rows = [("added", None), ("present", None), ("postponed", None), ("not_found", None), ("error", "K"), ("error", "J")]
    outcomes = spark.createDataFrame([("A", "B", "tv", *row) for row in rows],
                                     "ht string, at string, channel string, outcome string, error_code string")
    found = [(r.kind, r.code, r.message) for r in responses.lookup_audit_log(outcomes).collect()]
    assert found == [
        ("added", None, "*** A vs B on tv added."),
        ("postponed", None, "*** A vs B is postponed. ***"),
        ("error", "T", "*** A vs B on tv cannot be found. Error Code: T ***"),
        ("error", "K", "*** A vs B on tv cannot be found. Error Code: K ***"),
        ("error", "J", "*** A vs B on tv cannot be found. Error Code: J ***"),
    ]
