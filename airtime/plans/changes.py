"""Change detection over the daily snapshot history.

A change for run date D is an upcoming listing (date on or after D) whose key
(domain, date, channel, comp, ht, at), nulls equal, occurs exactly once among
the snapshots of D-2, D-1 and D.  It is ``new`` when that one row is from D and
``vanished`` otherwise.  Time, sport and seq are outside the key, so a moved
kick-off is not a change.  Absent days are skipped.

Plan: the scan prunes to the three days (a pushed-down range filter) and the
singleton test is a grouped count that combines map-side; the backfill form
puts each listing's rows in order of their snapshot day, where the gaps to the
row before and the row after tell the run dates on which a row stands alone,
so every run date is computed in one shuffle of the rows as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.dedupe import keep_singletons
from airtime.operators.routing import domain_list
from airtime.plans import sqlparts
from airtime.sources.schemas import CHANGE_COLUMNS, LISTING_KEY, SNAPSHOT_COLUMNS

DEFAULT_RUN_DATE = dt.date(2026, 2, 28)
DEFAULT_HISTORY_DATE = dt.date(2026, 2, 20)
HISTORY_DAYS = 3


def snapshot_history(snapshots: DataFrame, run_date: dt.date, days: int = HISTORY_DAYS, strict: bool = False) -> DataFrame:
    """Snapshot rows of the ``days`` days ending on ``run_date``, repeats kept.

    With ``strict`` the job fails when one of those days has no row.
    """
    first = run_date - dt.timedelta(days=days - 1)
    rows = snapshots.where(F.col("snapshot_date").between(F.lit(first), F.lit(run_date))).select(*SNAPSHOT_COLUMNS)
    if strict:
        present = {r[0] for r in rows.select("snapshot_date").distinct().collect()}
        missing = [first + dt.timedelta(days=k) for k in range(days) if first + dt.timedelta(days=k) not in present]
        if missing:
            raise ValueError("snapshot days missing: " + ", ".join(d.isoformat() for d in missing))
    return rows


def detect_changes(snapshots: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE, days: int = HISTORY_DAYS) -> DataFrame:
    """The change set for one run date."""
    window = snapshot_history(snapshots, run_date, days).where(F.col("date") >= F.lit(run_date))
    singles = keep_singletons(window, LISTING_KEY)
    return singles.select(
        *SNAPSHOT_COLUMNS,
        F.lit(run_date).alias("run_date"),
        F.when(F.col("snapshot_date") == F.lit(run_date), "new").otherwise("vanished").alias("change"),
    )


def backfill_changes(snapshots: DataFrame, days: int = HISTORY_DAYS, first_run: dt.date | None = None,
                     last_run: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Change sets for every run date from the first to the last stored snapshot day, in one job.

    A row is in the windows of its own day and the ``days - 1`` after it.  It is
    the only one of its listing there from the run date whose window no longer
    reaches the row before, until the day before the row after.
    ``first_run``/``last_run`` narrow the run dates; the snapshot scan is then
    pruned to the days they need.
    ``last_day`` caps run dates instead of the latest stored snapshot day.
    """
    rows = snapshots.select(*SNAPSHOT_COLUMNS)
    if first_run is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(first_run - dt.timedelta(days=days - 1)))
    if last_run is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(last_run))
    if last_day is None:
        last_day = snapshots.select(F.max("snapshot_date")).scalar()
    else:
        last_day = F.lit(last_day)
    # Listings of matches already played are in no change set; the key holds the match date.
    rows = rows.where(F.col("date") >= F.col("snapshot_date"))
    listing = Window.partitionBy(*LISTING_KEY).orderBy("snapshot_date")
    since = F.date_diff("snapshot_date", F.lag("snapshot_date").over(listing))
    until = F.date_diff(F.lead("snapshot_date").over(listing), "snapshot_date")
    rows = rows.select("*", F.greatest(F.lit(0), F.lit(days) - since).alias("__from"),
                       (F.least(F.lit(days), until) - 1).alias("__to")).where(F.col("__from") <= F.col("__to"))
    singles = rows.select(*SNAPSHOT_COLUMNS, F.explode(F.sequence("__from", "__to")).alias("__age"))
    singles = singles.withColumn("run_date", F.date_add("snapshot_date", F.col("__age")))
    singles = singles.where((F.col("run_date") <= last_day) & (F.col("date") >= F.col("run_date")))
    if first_run is not None:
        singles = singles.where(F.col("run_date") >= F.lit(first_run))
    if last_run is not None:
        singles = singles.where(F.col("run_date") <= F.lit(last_run))
    return singles.select(
        *SNAPSHOT_COLUMNS, "run_date", F.when(F.col("__age") == 0, "new").otherwise("vanished").alias("change"),
    ).select(*CHANGE_COLUMNS)


def change_counts(changes: DataFrame, by: str) -> DataFrame:
    """New and vanished rows per (run_date, ``by``)."""
    return changes.groupBy("run_date", by).agg(
        F.count_if(F.col("change") == "new").alias("new_rows"),
        F.count_if(F.col("change") == "vanished").alias("vanished_rows"),
    )


DETECT_CHANGES_SQL = "WITH" + sqlparts.changes_cte(DEFAULT_RUN_DATE.isoformat()) + "\nSELECT * FROM changes"

SNAPSHOT_HISTORY_SQL = """
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at" FROM snapshots
WHERE snapshot_date BETWEEN DATE '2026-02-20' - INTERVAL 2 DAY AND DATE '2026-02-20'
"""

BACKFILL_CHANGES_SQL = """
WITH bounds AS (SELECT max(snapshot_date) AS last_day FROM snapshots),
spread AS (
    SELECT s.*, CAST(s.snapshot_date + INTERVAL (k) DAY AS DATE) AS run_date
    FROM snapshots s, range(3) t(k), bounds
    WHERE s.snapshot_date + INTERVAL (k) DAY <= bounds.last_day
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, domain, date, channel, comp, ht, "at") AS n
    FROM spread WHERE date >= run_date
)
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", run_date,
       CASE WHEN snapshot_date = run_date THEN 'new' ELSE 'vanished' END AS change
FROM counted WHERE n = 1
"""

CHANGE_SUMMARY_SQL = "WITH bf AS (" + BACKFILL_CHANGES_SQL + """)
SELECT run_date, domain, count(*) FILTER (WHERE change = 'new') AS new_rows,
       count(*) FILTER (WHERE change = 'vanished') AS vanished_rows
FROM bf GROUP BY run_date, domain
"""

CHANNEL_CHURN_SQL = "WITH bf AS (" + BACKFILL_CHANGES_SQL + """)
SELECT run_date, channel, count(*) FILTER (WHERE change = 'new') AS new_rows,
       count(*) FILTER (WHERE change = 'vanished') AS vanished_rows
FROM bf GROUP BY run_date, channel
"""


def idle_domains(comp_aliases: DataFrame, changes: DataFrame) -> DataFrame:
    """Configured domains with no change to reconcile."""
    return domain_list(comp_aliases).join(changes.select("domain").distinct(), "domain", "left_anti")


IDLE_DOMAINS_SQL = "WITH" + sqlparts.changes_cte(DEFAULT_RUN_DATE.isoformat()) + """
SELECT DISTINCT domain FROM comp_aliases
WHERE domain IS NOT NULL AND domain NOT IN (SELECT domain FROM changes)
"""
