"""Reports joining the snapshot history with the event catalog and the broadcasts table.

A snapshot row matches a catalog event when comp, date, ht and at are all
equal; a null comp matches nothing.  Snapshot rows are reduced to distinct
(match, channel) pairs before joining, so the join sees each listing once
however many days it was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.plans.history import latest_upcoming
from airtime.plans.reconcile import CATALOG_NEAR_MISSES_SQL, MATCH_KEY

TOP_CHANNELS = 5


def catalog_drift(loads: DataFrame, catalog: DataFrame, near_misses: DataFrame) -> DataFrame:
    """Events whose match day moved between two loads of the catalog, and the listings that missed the event for it.

    An event stored twice in one load counts with its latest day; loads without
    the event are passed over.  The window's groups hold one event's loads.
    """
    dated = loads.groupBy("id_event", "load_date").agg(F.max("date").alias("new_date"))
    in_order = Window.partitionBy("id_event").orderBy("load_date")
    moves = dated.select("id_event", F.lag("load_date").over(in_order).alias("from_load"), F.col("load_date").alias("to_load"),
                         F.lag("new_date").over(in_order).alias("old_date"), "new_date").where("old_date <> new_date")
    events = catalog.groupBy("id_event").agg(F.min(F.struct("comp", "ht", "at")).alias("event"))
    missed = near_misses.groupBy("id_event", F.col("date").alias("old_date")).agg(F.count("*").alias("missed"))
    out = moves.join(events, "id_event", "left").join(missed, ["id_event", "old_date"], "left")
    return out.select("id_event", "event.comp", "event.ht", "event.at", "from_load", "to_load", "old_date", "new_date",
                      F.coalesce("missed", F.lit(0)).cast("bigint").alias("missed_listings"))


def catalog_coverage(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = latest_upcoming(snapshots)
    listings = rows.select("domain", "as_of", "date", "channel", "comp", "ht", "at").distinct()
    known = catalog.select(*MATCH_KEY).distinct().withColumn("__known", F.lit(True))
    flagged = listings.join(known, MATCH_KEY, "left")
    out = flagged.groupBy("domain", "as_of").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("__known").isNotNull()).alias("matched"))
    return out.withColumn("share", F.col("matched") / F.col("listings"))


def listed_events(snapshots: DataFrame, catalog: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct (event, channel[, extra]) pairs of snapshot rows matching catalog events."""
    extra = extra or []
    listed = snapshots.select(*MATCH_KEY, "channel", *extra).distinct()
    events = catalog.select(*MATCH_KEY, "id_event", "postponed")
    return listed.join(events, MATCH_KEY, "inner")


def channels_per_event(snapshots: DataFrame, catalog: DataFrame, broadcasts: DataFrame) -> DataFrame:
    listed = listed_events(snapshots, catalog).select("id_event", "channel").distinct()
    listed = listed.groupBy("id_event").agg(F.count(F.lit(1)).alias("listed_channels"))
    attached = broadcasts.select("id_event", "channel").distinct()
    attached = attached.groupBy("id_event").agg(F.count(F.lit(1)).alias("broadcast_channels"))
    out = listed.join(attached, "id_event", "left")
    return out.select("id_event", "listed_channels", F.coalesce("broadcast_channels", F.lit(0)).alias("broadcast_channels"))


def top_channels_by_events(snapshots: DataFrame, catalog: DataFrame, k: int = TOP_CHANNELS) -> DataFrame:
    pairs = listed_events(snapshots, catalog, ["domain"]).select("domain", "channel", "id_event").distinct()
    counts = pairs.groupBy("domain", "channel").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("domain").orderBy(F.col("events").desc(), F.col("channel").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("domain", "rank", "channel", "events")


def missing_broadcasts(snapshots: DataFrame, catalog: DataFrame, broadcasts: DataFrame) -> DataFrame:
    seen = snapshots.groupBy(*MATCH_KEY, "channel").agg(F.min("snapshot_date").alias("first_seen"))
    events = catalog.where(~F.col("postponed").eqNullSafe("yes")).select(*MATCH_KEY, "id_event")
    pairs = seen.join(events, MATCH_KEY, "inner").groupBy("id_event", "channel").agg(
        F.min("first_seen").alias("first_seen"))
    attached = broadcasts.select("id_event", "channel").distinct()
    return pairs.join(attached, ["id_event", "channel"], "left_anti")


def orphan_broadcasts(broadcasts: DataFrame, catalog: DataFrame, channel_aliases: DataFrame) -> DataFrame:
    pairs = broadcasts.select("id_event", "channel").distinct()
    known_events = catalog.select("id_event").distinct().withColumn("__event", F.lit(True))
    known_channels = channel_aliases.where(F.col("target").isNotNull()).select(
        F.col("target").alias("channel")).distinct().withColumn("__channel", F.lit(True))
    flagged = pairs.join(known_events, "id_event", "left").join(known_channels, "channel", "left")
    reason = F.when(F.col("__event").isNull(), "event").when(F.col("__channel").isNull(), "channel")
    return flagged.select("id_event", "channel", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_catalog_events(catalog: DataFrame) -> DataFrame:
    keyed = catalog.where(F.col("comp").isNotNull() & F.col("date").isNotNull()
                          & F.col("ht").isNotNull() & F.col("at").isNotNull())
    ids = keyed.select(*MATCH_KEY, "id_event").distinct()
    out = ids.groupBy(*MATCH_KEY).agg(F.array_sort(F.collect_list("id_event")).alias("ids"))
    out = out.withColumn("n", F.size("ids"))
    return out.where(F.col("n") >= 2)


CATALOG_COVERAGE_SQL = """
WITH latest AS (SELECT domain, max(snapshot_date) AS as_of FROM snapshots GROUP BY domain),
listings AS (SELECT DISTINCT s.domain, l.as_of, s.date, s.channel, s.comp, s.ht, s."at"
             FROM snapshots s JOIN latest l ON s.domain = l.domain
             WHERE s.snapshot_date = l.as_of AND s.date >= l.as_of),
flagged AS (SELECT li.*, EXISTS (SELECT 1 FROM event_catalog e WHERE e.comp = li.comp AND e.date = li.date
                                 AND e.ht = li.ht AND e."at" = li."at") AS known FROM listings li)
SELECT domain, as_of, count(*) AS listings, count(*) FILTER (WHERE known) AS matched,
       count(*) FILTER (WHERE known) / count(*) AS share
FROM flagged GROUP BY domain, as_of
"""

CHANNELS_PER_EVENT_SQL = """
WITH listed AS (SELECT e.id_event, count(DISTINCT s.channel) AS listed_channels
                FROM snapshots s JOIN event_catalog e
                  ON s.comp = e.comp AND s.date = e.date AND s.ht = e.ht AND s."at" = e."at"
                GROUP BY e.id_event),
attached AS (SELECT id_event, count(DISTINCT channel) AS broadcast_channels FROM broadcasts GROUP BY id_event)
SELECT l.id_event, l.listed_channels, coalesce(a.broadcast_channels, 0) AS broadcast_channels
FROM listed l LEFT JOIN attached a ON l.id_event = a.id_event
"""

TOP_CHANNELS_BY_EVENTS_SQL = """
WITH counts AS (SELECT s.domain, s.channel, count(DISTINCT e.id_event) AS events
                FROM snapshots s JOIN event_catalog e
                  ON s.comp = e.comp AND s.date = e.date AND s.ht = e.ht AND s."at" = e."at"
                GROUP BY s.domain, s.channel),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY events DESC, channel) AS INTEGER) AS rank
           FROM counts)
SELECT domain, rank, channel, events FROM ranked WHERE rank <= 5
"""

MISSING_BROADCASTS_SQL = """
WITH pairs AS (SELECT e.id_event, s.channel, min(s.snapshot_date) AS first_seen
               FROM snapshots s JOIN event_catalog e
                 ON s.comp = e.comp AND s.date = e.date AND s.ht = e.ht AND s."at" = e."at"
               WHERE e.postponed IS DISTINCT FROM 'yes'
               GROUP BY e.id_event, s.channel)
SELECT * FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM broadcasts b WHERE b.id_event = p.id_event AND b.channel = p.channel)
"""

ORPHAN_BROADCASTS_SQL = """
WITH pairs AS (SELECT DISTINCT id_event, channel FROM broadcasts)
SELECT id_event, channel,
       CASE WHEN id_event NOT IN (SELECT id_event FROM event_catalog WHERE id_event IS NOT NULL) THEN 'event'
            ELSE 'channel' END AS reason
FROM pairs
WHERE id_event NOT IN (SELECT id_event FROM event_catalog WHERE id_event IS NOT NULL)
   OR channel NOT IN (SELECT target FROM channel_aliases WHERE target IS NOT NULL)
"""

DUPLICATE_CATALOG_EVENTS_SQL = """
SELECT comp, date, ht, "at", list_sort(list(DISTINCT id_event)) AS ids,
       CAST(count(DISTINCT id_event) AS INTEGER) AS n
FROM event_catalog
WHERE comp IS NOT NULL AND date IS NOT NULL AND ht IS NOT NULL AND "at" IS NOT NULL
GROUP BY comp, date, ht, "at" HAVING count(DISTINCT id_event) >= 2
"""


def broadcast_backlog_age(snapshots: DataFrame, catalog: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Missing (event, channel) pairs whose match is still ahead, with how long each has waited.

    ``as_of`` is the latest stored snapshot day; ``waiting_days`` runs from the
    pair's first listing to it, ``days_to_match`` from it to the match.
    """
    as_of = snapshots.select(F.max("snapshot_date")).scalar()
    missing = missing_broadcasts(snapshots, catalog, broadcasts)
    dated = missing.join(catalog.select("id_event", "date"), "id_event")
    dated = dated.where(F.col("date") >= as_of)
    return dated.select(
        "id_event", "channel", "first_seen", F.col("date").alias("match_date"), as_of.alias("as_of"),
        F.date_diff(as_of, "first_seen").alias("waiting_days"), F.date_diff("date", as_of).alias("days_to_match"))


BROADCAST_BACKLOG_AGE_SQL = "WITH missing AS (" + MISSING_BROADCASTS_SQL + """),
b AS (SELECT max(snapshot_date) AS as_of FROM snapshots)
SELECT m.id_event, m.channel, m.first_seen, e.date AS match_date, b.as_of,
       CAST(b.as_of - m.first_seen AS INTEGER) AS waiting_days, CAST(e.date - b.as_of AS INTEGER) AS days_to_match
FROM missing m JOIN event_catalog e ON e.id_event = m.id_event, b
WHERE e.date >= b.as_of
"""

CATALOG_DRIFT_SQL = "WITH near AS (" + CATALOG_NEAR_MISSES_SQL + """),
dated AS (SELECT id_event, load_date, max(date) AS date FROM catalog_loads GROUP BY id_event, load_date),
moves AS (SELECT id_event, lag(load_date) OVER w AS from_load, load_date AS to_load, lag(date) OVER w AS old_date,
                 date AS new_date
          FROM dated WINDOW w AS (PARTITION BY id_event ORDER BY load_date)),
events AS (SELECT id_event, min(struct_pack(comp, ht, "at")) AS e FROM event_catalog GROUP BY id_event)
SELECT m.id_event, e.comp, e.ht, e."at", from_load, to_load, old_date, new_date,
       (SELECT count(*) FROM near n WHERE n.id_event = m.id_event AND n.date = m.old_date) AS missed_listings
FROM moves m LEFT JOIN events ON events.id_event = m.id_event WHERE old_date <> new_date
"""
