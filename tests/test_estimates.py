"""Sketch-based estimates stay within their stated tolerances of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from airtime.plans import history, raw
from airtime.sources.tables import TableSet


def test_distinct_listings_per_day_within_five_percent(spark, sf01_dir):
    t = TableSet(spark, sf01_dir)
    est = {r.snapshot_date: r.listings_est for r in raw.approx_distinct_listings_per_day(t.raw_listings).collect()}
    exact = t.raw_listings.select("snapshot_date", *raw.LISTING_TEXT).distinct().groupBy("snapshot_date").count()
    exact = {r.snapshot_date: r["count"] for r in exact.collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_distinct_teams_per_channel_within_five_percent(spark, sf01_dir):
    t = TableSet(spark, sf01_dir)
    est = {r.channel: r.teams_est for r in raw.approx_distinct_teams_per_channel(t.snapshots).collect()}
    names = t.snapshots.select("channel", F.explode(F.array("ht", "at")).alias("team")).distinct()
    exact = {r.channel: r["count"] for r in names.groupBy("channel").count().collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - n) <= 0.05 * n for c, n in exact.items())


def test_heavy_channels_cover_every_heavy_slug(spark, sf01_dir):
    t = TableSet(spark, sf01_dir)
    est = {r.channel: r.est_share for r in raw.approx_heavy_channels(t.raw_listings).collect()}
    counts = t.raw_listings.where(F.col("channel").isNotNull()).groupBy("channel").count().collect()
    total = sum(r["count"] for r in counts)
    share = {r.channel: r["count"] / total for r in counts}
    assert {c for c, s in share.items() if s >= 0.01} <= est.keys()
    assert all(share[c] >= 0.009 and abs(est[c] - share[c]) <= 0.05 * share[c] for c in est)


def test_lead_time_quantiles_hit_their_ranks(spark, sf01_dir):
    t = TableSet(spark, sf01_dir)
    lifetimes = history.listing_lifetimes(t.snapshots)
    leads = {}
    for r in lifetimes.select("domain", "lead_days").collect():
        leads.setdefault(r.domain, []).append(r.lead_days)
    for r in history.approx_lead_time_quantiles(t.snapshots).collect():
        values = sorted(leads[r.domain])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - round(q * n)) <= 0.01 * n + 1 for k in ranks), (r.domain, q, got)
