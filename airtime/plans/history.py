"""Reports over the stored snapshot history: volumes, gaps, lifetimes, time changes and schedules.

All reports group on listing keys with nulls equal (a null competition is a
value).  Counts of distinct rows are cascaded aggregations rather than several
distinct aggregates at once, so each level shrinks the data before the next
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.dedupe import repeated_rows
from airtime.operators.routing import domain_list
from airtime.sources.schemas import LISTING_KEY, SNAPSHOT_COLUMNS

LISTING_FIELDS = ["date", "channel", "comp", "ht", "at"]


def snapshot_day_counts(snapshots: DataFrame) -> DataFrame:
    full = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_listing = full.groupBy("domain", "snapshot_date", *LISTING_FIELDS).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    per_day = per_listing.groupBy("domain", "snapshot_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("listings"),
        F.sum("distinct_rows").alias("distinct_rows"))
    return per_day.select(
        "domain", "snapshot_date", F.col("rows").cast("bigint").alias("rows"), "listings",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def missing_snapshot_days(snapshots: DataFrame, comp_aliases: DataFrame) -> DataFrame:
    """Every (domain, day) in the stored period with no snapshot row, for every configured domain."""
    period = snapshots.select(F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))).scalar()
    grid = domain_list(comp_aliases).select("domain", F.explode(period).alias("snapshot_date"))
    stored = snapshots.select("domain", "snapshot_date").distinct()
    return grid.join(stored, ["domain", "snapshot_date"], "left_anti")


def duplicate_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    return repeated_rows(snapshots.select(*SNAPSHOT_COLUMNS), "copies")


def listing_lifetimes(snapshots: DataFrame) -> DataFrame:
    days = snapshots.select(*LISTING_KEY, "snapshot_date").distinct()
    life = days.groupBy(*LISTING_KEY).agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("days_seen"))
    return life.withColumn("lead_days", F.date_diff("date", "first_seen"))


def lead_time_histogram(snapshots: DataFrame) -> DataFrame:
    return listing_lifetimes(snapshots).groupBy("domain", "lead_days").agg(F.count(F.lit(1)).alias("listings"))


def approx_lead_time_quantiles(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of lead days per domain, from a mergeable quantile sketch."""
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    out = listing_lifetimes(snapshots).groupBy("domain").agg(q.alias("q"))
    return out.select("domain", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def flapping_listings(snapshots: DataFrame) -> DataFrame:
    """Keys missing on a day strictly inside their seen period while their domain has rows that day.

    A domain's snapshot days are numbered in order; the days of the domain
    within [first_seen, last_seen] are then a difference of two numbers, found
    by equi-joins rather than a range join.
    """
    domain_days = snapshots.select("domain", "snapshot_date").distinct()
    numbered = domain_days.withColumn(
        "day_no", F.row_number().over(Window.partitionBy("domain").orderBy("snapshot_date")))
    life = listing_lifetimes(snapshots)
    first = numbered.select("domain", F.col("snapshot_date").alias("first_seen"), F.col("day_no").alias("first_no"))
    last = numbered.select("domain", F.col("snapshot_date").alias("last_seen"), F.col("day_no").alias("last_no"))
    out = life.join(first, ["domain", "first_seen"]).join(last, ["domain", "last_seen"])
    gaps = (F.col("last_no") - F.col("first_no") + 1 - F.col("days_seen")).cast("int")
    return out.select(*LISTING_KEY, gaps.alias("gap_days")).where(F.col("gap_days") > 0)


def kickoff_time_changes(snapshots: DataFrame) -> DataFrame:
    """Kick-off time changes between consecutive snapshot days of a listing key."""
    per_day = snapshots.groupBy(*LISTING_KEY, "snapshot_date").agg(
        F.count_distinct("time").alias("times"), F.min("time").alias("time"))
    w = Window.partitionBy(*LISTING_KEY).orderBy("snapshot_date")
    paired = per_day.select(
        *LISTING_KEY, "snapshot_date", "times", "time",
        F.lag("snapshot_date").over(w).alias("prev_day"), F.lag("times").over(w).alias("prev_times"),
        F.lag("time").over(w).alias("old_time"))
    changed = paired.where(
        (F.date_diff("snapshot_date", "prev_day") == 1) & (F.col("times") == 1) & (F.col("prev_times") == 1)
        & (F.col("old_time") != F.col("time")))
    return changed.select(*LISTING_KEY, "snapshot_date", "old_time", F.col("time").alias("new_time"))


def channel_schedule_clashes(snapshots: DataFrame) -> DataFrame:
    pairs = snapshots.select("snapshot_date", "channel", "date", "time", "ht", "at").distinct()
    out = pairs.groupBy("snapshot_date", "channel", "date", "time").agg(F.count(F.lit(1)).alias("matches"))
    return out.where(F.col("matches") >= 2)


def match_day_load(snapshots: DataFrame) -> DataFrame:
    listings = snapshots.select("domain", "date", "channel", "comp", "ht", "at").distinct()
    return listings.groupBy("domain", "date").agg(
        F.count_distinct(F.struct("comp", "ht", "at")).alias("matches"),
        F.count_distinct("channel").alias("channels"),
        F.count(F.lit(1)).alias("listings"))


def latest_upcoming(snapshots: DataFrame) -> DataFrame:
    """Rows of each domain's latest snapshot day whose match is on or after that day, with ``as_of``."""
    latest = snapshots.groupBy("domain").agg(F.max("snapshot_date").alias("as_of"))
    rows = snapshots.join(latest, "domain").where(F.col("snapshot_date") == F.col("as_of"))
    return rows.where(F.col("date") >= F.col("as_of"))


def team_schedule(snapshots: DataFrame) -> DataFrame:
    rows = latest_upcoming(snapshots)
    sides = F.array(
        F.struct(F.col("ht").alias("team"), F.col("at").alias("opponent"), F.lit(True).alias("home")),
        F.struct(F.col("at").alias("team"), F.col("ht").alias("opponent"), F.lit(False).alias("home")))
    teams = rows.select("domain", "date", "comp", "channel", "as_of", F.inline(sides))
    out = teams.groupBy("domain", "team", "date", "comp", "opponent", "home").agg(
        F.array_sort(F.collect_set("channel")).alias("channels"), F.max("as_of").alias("as_of"))
    return out



SNAPSHOT_DAY_COUNTS_SQL = """
SELECT domain, snapshot_date, count(*) AS rows,
       count(DISTINCT (date, channel, comp, ht, "at")) AS listings,
       count(*) - count(DISTINCT (seq, date, time, sport, channel, comp, ht, "at")) AS repeated_rows
FROM snapshots GROUP BY domain, snapshot_date
"""

MISSING_SNAPSHOT_DAYS_SQL = """
WITH b AS (SELECT min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM snapshots),
grid AS (SELECT d.domain, CAST(g.day AS DATE) AS snapshot_date
         FROM (SELECT DISTINCT domain FROM comp_aliases WHERE domain IS NOT NULL) d, b,
              generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(day))
SELECT domain, snapshot_date FROM grid
WHERE NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.domain = grid.domain AND s.snapshot_date = grid.snapshot_date)
"""

DUPLICATE_SNAPSHOT_ROWS_SQL = """
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at", count(*) AS copies
FROM snapshots GROUP BY ALL HAVING count(*) >= 2
"""

LISTING_LIFETIMES_SQL = """
SELECT domain, date, channel, comp, ht, "at", min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(DISTINCT snapshot_date) AS INTEGER) AS days_seen,
       CAST(date - min(snapshot_date) AS INTEGER) AS lead_days
FROM snapshots GROUP BY domain, date, channel, comp, ht, "at"
"""

LEAD_TIME_HISTOGRAM_SQL = "WITH life AS (" + LISTING_LIFETIMES_SQL + """)
SELECT domain, lead_days, count(*) AS listings FROM life GROUP BY domain, lead_days
"""

FLAPPING_LISTINGS_SQL = """
WITH life AS (
    SELECT domain, date, channel, comp, ht, "at", min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
           count(DISTINCT snapshot_date) AS days_seen
    FROM snapshots GROUP BY domain, date, channel, comp, ht, "at"),
domain_days AS (SELECT DISTINCT domain, snapshot_date FROM snapshots)
SELECT l.domain, l.date, l.channel, l.comp, l.ht, l."at",
       CAST(count(*) - (l.days_seen - 2) AS INTEGER) AS gap_days
FROM life l JOIN domain_days d ON d.domain = l.domain AND d.snapshot_date > l.first_seen
                               AND d.snapshot_date < l.last_seen
GROUP BY l.domain, l.date, l.channel, l.comp, l.ht, l."at", l.days_seen
HAVING count(*) - (l.days_seen - 2) > 0
"""

KICKOFF_TIME_CHANGES_SQL = """
WITH per_day AS (
    SELECT domain, date, channel, comp, ht, "at", snapshot_date, count(DISTINCT time) AS times, min(time) AS time
    FROM snapshots GROUP BY domain, date, channel, comp, ht, "at", snapshot_date)
SELECT c.domain, c.date, c.channel, c.comp, c.ht, c."at", c.snapshot_date, p.time AS old_time, c.time AS new_time
FROM per_day c JOIN per_day p
  ON c.domain = p.domain AND c.date = p.date AND c.channel = p.channel AND c.comp IS NOT DISTINCT FROM p.comp
 AND c.ht = p.ht AND c."at" = p."at" AND p.snapshot_date = c.snapshot_date - INTERVAL 1 DAY
WHERE c.times = 1 AND p.times = 1 AND c.time <> p.time
"""

CHANNEL_SCHEDULE_CLASHES_SQL = """
SELECT snapshot_date, channel, date, time, count(DISTINCT (ht, "at")) AS matches
FROM snapshots GROUP BY snapshot_date, channel, date, time HAVING count(DISTINCT (ht, "at")) >= 2
"""

MATCH_DAY_LOAD_SQL = """
SELECT domain, date, count(DISTINCT (comp, ht, "at")) AS matches, count(DISTINCT channel) AS channels,
       count(DISTINCT (channel, comp, ht, "at")) AS listings
FROM snapshots GROUP BY domain, date
"""

TEAM_SCHEDULE_SQL = """
WITH latest AS (SELECT domain, max(snapshot_date) AS as_of FROM snapshots GROUP BY domain),
rows AS (SELECT s.*, l.as_of FROM snapshots s JOIN latest l ON s.domain = l.domain
         WHERE s.snapshot_date = l.as_of AND s.date >= l.as_of),
sides AS (SELECT domain, ht AS team, date, comp, "at" AS opponent, true AS home, channel, as_of FROM rows
          UNION ALL
          SELECT domain, "at" AS team, date, comp, ht AS opponent, false AS home, channel, as_of FROM rows)
SELECT domain, team, date, comp, opponent, home, list_sort(list(DISTINCT channel)) AS channels, max(as_of) AS as_of
FROM sides GROUP BY domain, team, date, comp, opponent, home
"""
