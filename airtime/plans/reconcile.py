"""Reconciliation: changed listings against the event catalog and the attached broadcasts.

Each change row matches catalog events with equal comp, date, ht and at (a
null comp matches nothing).  No match gives one ``not_found`` row; otherwise
one row per event: ``postponed`` when the catalog flag is exactly "yes",
``present`` when the (event, channel) pair is already a broadcast or was taken
by an earlier row of the same run, else ``added``.

Plan: two equi-joins (catalog, distinct broadcast pairs) that adaptive
execution plans by their runtime size, and one window partitioned by the
(event, channel) pair, whose groups hold only the few listings of one match on
one channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions import messages
from airtime.functions.text import lookup_key
from airtime.plans import sqlparts
from airtime.plans.changes import DEFAULT_RUN_DATE, backfill_changes, detect_changes
from airtime.sources.schemas import BROADCASTS, CHANGE_COLUMNS, OUTCOME_COLUMNS, DateType, StructField, StructType
from airtime.sources.store import read_or_empty
from airtime.sources.tables import TableSet

MATCH_KEY = ["comp", "date", "ht", "at"]
STREAM_FIRST_RUN = dt.date(2026, 2, 11)
STREAM_LAST_RUN = dt.date(2026, 2, 28)
RUN_ORDER = ["domain", "date", "comp", "ht", "at", "snapshot_date", "seq"]
DEFAULT_LOGGED_AT = dt.datetime(2026, 2, 28, 6, 0, 0)


def match_events(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Changes with every catalog event of the same match (``id_event`` null when none)."""
    events = catalog.select(*MATCH_KEY, "id_event", "postponed")
    return changes.join(events, MATCH_KEY, "left").select(*changes.columns, "id_event", "postponed")


def attached_pairs(broadcasts: DataFrame) -> DataFrame:
    return broadcasts.select("id_event", "channel").distinct().withColumn("__attached", F.lit(True))


def classify(matches: DataFrame, broadcasts: DataFrame, order: list[str] = RUN_ORDER) -> DataFrame:
    """Outcome per matched row, given the pairs already attached and the run order."""
    with_pairs = matches.join(attached_pairs(broadcasts), ["id_event", "channel"], "left")
    # Unmatched rows carry their own identity in the partition key, so they
    # spread out instead of gathering per channel; their rank is unused.
    spread = [F.when(F.col("id_event").isNull(), F.col(c)) for c in order]
    first = Window.partitionBy("id_event", "channel", *spread).orderBy(*order)
    ranked = with_pairs.withColumn("__rank", F.row_number().over(first))
    outcome = (
        F.when(F.col("id_event").isNull(), "not_found")
        .when(F.col("postponed").eqNullSafe("yes"), "postponed")
        .when(F.col("__attached") | (F.col("__rank") > 1), "present")
        .otherwise("added")
    )
    return ranked.withColumn("outcome", outcome)


def reconcile(changes: DataFrame, catalog: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """Outcome rows for a change set."""
    classified = classify(match_events(changes.select(*CHANGE_COLUMNS), catalog), broadcasts)
    return classified.select(*OUTCOME_COLUMNS)


def reconcile_broadcasts(tables: TableSet, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    return reconcile(detect_changes(tables.snapshots, run_date), tables.event_catalog, tables.broadcasts)


def reconcile_run_dates(tables: TableSet, first: dt.date, last: dt.date, broadcasts: DataFrame | None = None) -> DataFrame:
    """Reconcile every run date from ``first`` to ``last`` as if run one after another.

    Each run sees the broadcasts attached by earlier runs.  A pair is added at
    its first candidate row over (run_date, run order) unless already
    attached, and is present at every later row, so all runs are one job: the
    change sets of all run dates, one catalog join, one broadcasts join and one
    window per (event, channel) pair.
    """
    changes = backfill_changes(tables.snapshots, first_run=first, last_run=last)
    matched = match_events(changes, tables.event_catalog)
    attached = tables.broadcasts if broadcasts is None else broadcasts
    return classify(matched, attached, ["run_date", *RUN_ORDER]).select(*OUTCOME_COLUMNS)


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Counts of each outcome per domain."""
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("added", "present", "postponed", "not_found")]
    return outcomes.groupBy("domain").agg(*counts)


def added_messages(outcomes: DataFrame, logged_at: dt.datetime = DEFAULT_LOGGED_AT) -> DataFrame:
    """Audit rows of the added log, one per added pair."""
    rows = outcomes.where(F.col("outcome") == "added")
    return rows.select(messages.logged(logged_at).alias("logged"), messages.added_message().alias("message"))


def error_messages(outcomes: DataFrame, logged_at: dt.datetime = DEFAULT_LOGGED_AT) -> DataFrame:
    """Audit rows of the error log, one per listing whose event was not found."""
    rows = outcomes.where(F.col("outcome") == "not_found")
    return rows.select(messages.logged(logged_at).alias("logged"), messages.not_found_message().alias("message"))


def added_pairs(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "added").select("id_event", "channel")


def broadcasts_after_apply(broadcasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The broadcasts table with the run's added pairs appended; stored rows are never rewritten."""
    return broadcasts.select("id_event", "channel").unionByName(added_pairs(outcomes))


ADDED_BROADCASTS = StructType(BROADCASTS.fields + [StructField("run_date", DateType())])


def attached_before(spark, broadcasts: DataFrame, store: str, run_date: dt.date) -> DataFrame:
    """Stored broadcasts plus the pairs that runs before ``run_date`` appended to ``store``."""
    earlier = read_or_empty(spark, f"{store}/broadcasts_added", ADDED_BROADCASTS).where(
        F.col("run_date") < F.lit(run_date))
    return broadcasts.select("id_event", "channel").unionByName(earlier.select("id_event", "channel"))


def postponed_matches(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "postponed").select(
        "domain", "date", "channel", "comp", "ht", "at", "id_event", "change")


def catalog_near_misses(outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog events one day off for listings the catalog could not match."""
    misses = outcomes.where((F.col("outcome") == "not_found") & F.col("comp").isNotNull())
    misses = misses.select("domain", "date", "channel", "comp", "ht", "at")
    events = catalog.select("comp", "ht", "at", "id_event", F.col("date").alias("catalog_date"))
    # Each miss asks for the day before and the day after, so it never meets the pair's other games.
    near_days = F.explode(F.array(F.date_sub("date", 1), F.date_add("date", 1)))
    near = misses.withColumn("catalog_date", near_days).join(events, ["comp", "ht", "at", "catalog_date"], "inner")
    return near.select("domain", "date", "channel", "comp", "ht", "at", "id_event", "catalog_date")


_RUN = DEFAULT_RUN_DATE.isoformat()
_OUTCOMES = "WITH" + sqlparts.changes_cte(_RUN) + "," + sqlparts.outcomes_cte()

RECONCILE_BROADCASTS_SQL = _OUTCOMES + "\nSELECT * FROM outcomes"

RUN_SUMMARY_SQL = _OUTCOMES + """
SELECT domain, count(*) FILTER (WHERE outcome = 'added') AS added,
       count(*) FILTER (WHERE outcome = 'present') AS present,
       count(*) FILTER (WHERE outcome = 'postponed') AS postponed,
       count(*) FILTER (WHERE outcome = 'not_found') AS not_found
FROM outcomes GROUP BY domain
"""

ADDED_MESSAGES_SQL = _OUTCOMES + """
SELECT '2026-02-28 06:00:00' AS logged, '*** ' || ht || ' vs ' || "at" || ' on ' || channel || ' added.' AS message
FROM outcomes WHERE outcome = 'added'
"""

ERROR_MESSAGES_SQL = _OUTCOMES + """
SELECT '2026-02-28 06:00:00' AS logged,
       '*** ' || ht || ' vs ' || "at" || ' on ' || channel || ' cannot be found. Error Code: T ***' AS message
FROM outcomes WHERE outcome = 'not_found'
"""

BROADCASTS_AFTER_APPLY_SQL = _OUTCOMES + """
SELECT id_event, channel FROM broadcasts
UNION ALL
SELECT id_event, channel FROM outcomes WHERE outcome = 'added'
"""

POSTPONED_MATCHES_SQL = _OUTCOMES + """
SELECT domain, date, channel, comp, ht, "at", id_event, change FROM outcomes WHERE outcome = 'postponed'
"""

CATALOG_NEAR_MISSES_SQL = _OUTCOMES + """
SELECT o.domain, o.date, o.channel, o.comp, o.ht, o."at", e.id_event, e.date AS catalog_date
FROM outcomes o JOIN event_catalog e ON o.comp = e.comp AND o.ht = e.ht AND o."at" = e."at"
WHERE o.outcome = 'not_found' AND abs(e.date - o.date) = 1
"""


def lookup_keys(changes: DataFrame) -> DataFrame:
    """The event service's lookup key for each changed listing (null when comp is null)."""
    return changes.select("domain", "date", "channel", "comp", "ht", "at",
                          lookup_key("comp", "date", "ht", "at").alias("lookup_key"))


LOOKUP_KEYS_SQL = "WITH" + sqlparts.changes_cte(_RUN) + """
SELECT domain, date, channel, comp, ht, "at",
       comp || '_' || strftime(date, '%Y-%m-%d') || '_' || ht || '_vs_' || "at" AS lookup_key
FROM changes
"""

STREAM_OUTCOMES_SQL = """
WITH bounds AS (SELECT max(snapshot_date) AS last_day FROM snapshots),
spread AS (
    SELECT s.*, CAST(s.snapshot_date + INTERVAL (k) DAY AS DATE) AS run_date
    FROM snapshots s, range(3) t(k), bounds
    WHERE s.snapshot_date + INTERVAL (k) DAY <= bounds.last_day
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, domain, date, channel, comp, ht, "at") AS n
    FROM spread WHERE date >= run_date AND run_date BETWEEN DATE '2026-02-11' AND DATE '2026-02-28'
),
changes AS (
    SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date,
           CASE WHEN snapshot_date = run_date THEN 'new' ELSE 'vanished' END AS change
    FROM counted WHERE n = 1
),
matched AS (
    SELECT c.*, e.id_event, e.postponed
    FROM changes c LEFT JOIN event_catalog e
      ON c.comp = e.comp AND c.date = e.date AND c.ht = e.ht AND c."at" = e."at"
),
ranked AS (
    SELECT m.*,
           row_number() OVER (PARTITION BY id_event, channel
                              ORDER BY run_date, domain, date, comp, ht, "at", snapshot_date, seq) AS pair_rank,
           EXISTS (SELECT 1 FROM broadcasts b WHERE b.id_event = m.id_event AND b.channel = m.channel) AS attached
    FROM matched m
)
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date, change, id_event,
       CASE WHEN id_event IS NULL THEN 'not_found'
            WHEN postponed IS NOT DISTINCT FROM 'yes' THEN 'postponed'
            WHEN attached OR pair_rank > 1 THEN 'present'
            ELSE 'added' END AS outcome
FROM ranked
"""
