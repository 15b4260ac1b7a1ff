"""Jobs and checks over the raw listings: reading a day, splitting, routing, validation and volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import listing_date, valid_time
from airtime.functions.text import split_teams
from airtime.operators.routing import domain_patterns, route_to_domains
from airtime.plans import sqlparts
from airtime.plans.normalize import DEFAULT_YEAR, SNAPSHOT_KEY, parsed_routed, resolve_parsed
from airtime.session import broadcast_if_small
from airtime.sources.schemas import RAW_LISTINGS
from airtime.sources.tables import TableSet

DEFAULT_DAY = dt.date(2026, 3, 15)
HEAVY_SHARE = 0.01
LISTING_TEXT = ["channel", "date", "time", "sport", "teams", "comp"]


class MissingDayError(RuntimeError):
    """Raised when a day that must have been extracted has no raw rows."""


def raw_listings_for_day(raw: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """All raw rows of one snapshot day, repeats kept; fails when the day was never extracted."""
    rows = raw.where(F.col("snapshot_date") == F.lit(day)).select(*[f.name for f in RAW_LISTINGS.fields])
    if rows.isEmpty():
        raise MissingDayError(f"no raw listings for snapshot day {day.isoformat()}")
    return rows


def split_teams_report(raw: DataFrame) -> DataFrame:
    rows = raw.select("snapshot_date", "seq", "teams").distinct()
    ht, at = split_teams("teams")
    return rows.select("snapshot_date", "seq", ht.alias("ht_text"), at.alias("at_text"))


def routed_listings(tables: TableSet) -> DataFrame:
    routed = route_to_domains(tables.raw_listings.select("snapshot_date", "seq", "sport", "comp"),
                              tables.comp_aliases, bound_rows=tables.alias_rows("comp_aliases"))
    return routed.select("snapshot_date", "seq", "domain").distinct()


def cross_domain_listings(tables: TableSet) -> DataFrame:
    out = routed_listings(tables).groupBy("snapshot_date", "seq").agg(
        F.array_sort(F.collect_list("domain")).alias("domains"))
    out = out.withColumn("n", F.size("domains"))
    return out.where(F.col("n") >= 2)


def unrouted_competitions(tables: TableSet) -> DataFrame:
    """(sport, comp) pairs of sport listings whose competition no fitting domain accepts.

    Raw rows are first counted per (sport, comp).  Each of those few pairs then
    looks through the list of domains, one value for each sport covered.
    """
    pairs = tables.raw_listings.where(F.col("sport").isNotNull() & F.col("comp").isNotNull()).groupBy(
        "sport", "comp").agg(F.count(F.lit(1)).alias("rows"))
    bound = tables.alias_rows("comp_aliases")
    domains = domain_patterns(tables.comp_aliases).select(F.collect_list(F.struct("domain", "sport_pattern"))).scalar()
    fitting = pairs.select("*", F.inline(domains)).where(F.col("sport").contains(F.col("sport_pattern")))
    sources = tables.comp_aliases.select("domain", F.col("source").alias("comp")).distinct().withColumn(
        "__accepted", F.lit(True))
    checked = fitting.join(broadcast_if_small(sources, bound), ["domain", "comp"], "left")
    out = checked.groupBy("sport", "comp").agg(F.max("rows").alias("rows"),
                                               F.count_if(F.col("__accepted").isNotNull()).alias("__accepting"))
    return out.where(F.col("__accepting") == 0).select("sport", "comp", "rows")


def quarantine_reason(year: int = DEFAULT_YEAR) -> F.Column:
    null_field = F.col("sport").isNull() | F.col("teams").isNull() | F.col("comp").isNull() | F.col("channel").isNull()
    return (
        F.when(null_field, "null_field")
        .when(listing_date("date", year).isNull(), "bad_date")
        .when(~F.coalesce(valid_time("time"), F.lit(False)), "bad_time")
    )


def raw_quarantine(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raw rows no normalisation can use, one per (snapshot_date, seq), with the first failing check."""
    checked = raw.select("snapshot_date", "seq", quarantine_reason(year).alias("reason"))
    return checked.where(F.col("reason").isNotNull()).distinct()


def late_raw_batches(raw: DataFrame) -> DataFrame:
    late = raw.where(F.to_date("loaded_at") > F.col("snapshot_date"))
    return late.groupBy("snapshot_date", "channel").agg(
        F.count(F.lit(1)).alias("late_rows"), F.min("loaded_at").alias("first_late_at"))


def approx_heavy_channels(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Slugs carrying at least ``share`` of all rows.

    Per-slug counts are combined map-side, so the result is exact at the cost
    of one small aggregation; the total is a scalar over those counts.
    """
    counts = raw.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    out = counts.select("channel", (F.col("n") / total).alias("est_share"))
    return out.where(F.col("est_share") >= share)


def approx_distinct_listings_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct listing texts per snapshot day (nulls are values).

    Each listing is hashed with a null flag per column, so a null and an empty
    or shifted value never hash alike.
    """
    listing = F.xxhash64(*[x for c in LISTING_TEXT for x in (F.col(c), F.col(c).isNull())])
    out = raw.groupBy("snapshot_date").agg(F.approx_count_distinct(listing, rsd).alias("est"))
    return out.select("snapshot_date", F.col("est").cast("double").alias("listings_est"))


def approx_distinct_teams_per_channel(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    names = snapshots.select("channel", F.explode(F.array("ht", "at")).alias("team"))
    out = names.groupBy("channel").agg(F.approx_count_distinct("team", rsd).alias("est"))
    return out.select("channel", F.col("est").cast("double").alias("teams_est"))


def normalisation_yield(tables: TableSet, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per raw snapshot day: rows read, routed, quarantined, resolved and kept.

    Kept rows are one per snapshot key, so both resolved and kept counts come
    from one aggregation of the resolved rows by key; keep-first itself is
    not needed for counting.
    """
    raw_rows = tables.raw_listings.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    parsed = parsed_routed(tables, None, year)
    bad = F.col("date").isNull() | ~F.col("time_ok")
    routed = parsed.select("snapshot_date", "seq", "domain", bad.alias("bad")).distinct()
    routed = routed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("routed"), F.count_if("bad").alias("quarantined"))
    resolved = resolve_parsed(tables, parsed).select(*SNAPSHOT_KEY, "seq").distinct()
    per_key = resolved.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_key.groupBy("snapshot_date").agg(F.sum("n").alias("resolved"), F.count(F.lit(1)).alias("kept"))
    out = raw_rows.join(routed, "snapshot_date", "left").join(per_day, "snapshot_date", "left")
    return out.select("snapshot_date", "raw_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                      for c in ("routed", "quarantined", "resolved", "kept")])


RAW_LISTINGS_FOR_DAY_SQL = """
SELECT snapshot_date, seq, date, time, sport, teams, comp, channel, loaded_at FROM raw_listings
WHERE snapshot_date = DATE '2026-03-15'
"""

SPLIT_TEAMS_SQL = f"""
SELECT DISTINCT snapshot_date, seq, {sqlparts.home_expr('teams')} AS ht_text, {sqlparts.away_expr('teams')} AS at_text
FROM raw_listings
"""

ROUTED_LISTINGS_SQL = f"""
SELECT DISTINCT r.snapshot_date, r.seq, ca.domain
FROM raw_listings r JOIN (SELECT DISTINCT domain, source FROM comp_aliases WHERE domain IS NOT NULL) ca
  ON r.comp = ca.source
WHERE {sqlparts.sport_ok_expr('r.sport', 'ca.domain')}
"""

CROSS_DOMAIN_LISTINGS_SQL = "WITH routed AS (" + ROUTED_LISTINGS_SQL + """)
SELECT snapshot_date, seq, list_sort(list(domain)) AS domains, CAST(count(*) AS INTEGER) AS n
FROM routed GROUP BY snapshot_date, seq HAVING count(*) >= 2
"""

UNROUTED_COMPETITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT domain FROM comp_aliases WHERE domain IS NOT NULL),
fitting AS (SELECT r.sport, r.comp, d.domain FROM raw_listings r JOIN d ON {sqlparts.sport_ok_expr('r.sport', 'd.domain')}
            WHERE r.comp IS NOT NULL),
rows AS (SELECT sport, comp, count(*) AS rows FROM raw_listings
         WHERE sport IS NOT NULL AND comp IS NOT NULL GROUP BY sport, comp)
SELECT r.sport, r.comp, r.rows FROM rows r
WHERE EXISTS (SELECT 1 FROM d WHERE {sqlparts.sport_ok_expr('r.sport', 'd.domain')})
  AND NOT EXISTS (SELECT 1 FROM d JOIN comp_aliases ca ON ca.domain = d.domain
                  WHERE {sqlparts.sport_ok_expr('r.sport', 'd.domain')} AND ca.source = r.comp)
"""

RAW_QUARANTINE_SQL = f"""
SELECT DISTINCT snapshot_date, seq,
       CASE WHEN sport IS NULL OR teams IS NULL OR comp IS NULL OR channel IS NULL THEN 'null_field'
            WHEN ({sqlparts.date_expr('date', DEFAULT_YEAR)}) IS NULL THEN 'bad_date'
            WHEN NOT coalesce({sqlparts.time_ok_expr('time')}, false) THEN 'bad_time' END AS reason
FROM raw_listings
WHERE sport IS NULL OR teams IS NULL OR comp IS NULL OR channel IS NULL
   OR ({sqlparts.date_expr('date', DEFAULT_YEAR)}) IS NULL OR NOT coalesce({sqlparts.time_ok_expr('time')}, false)
"""

LATE_RAW_BATCHES_SQL = """
SELECT snapshot_date, channel, count(*) AS late_rows, min(loaded_at) AS first_late_at
FROM raw_listings WHERE CAST(loaded_at AS DATE) > snapshot_date GROUP BY snapshot_date, channel
"""

NORMALISATION_YIELD_SQL = "WITH" + sqlparts.normalized_cte() + """,
raw_rows AS (SELECT snapshot_date, count(*) AS raw_rows FROM raw_listings GROUP BY snapshot_date),
routed_days AS (SELECT snapshot_date, count(*) AS routed,
                       count(*) FILTER (WHERE bad) AS quarantined
                FROM (SELECT DISTINCT snapshot_date, seq, domain,
                             (date IS NULL OR NOT coalesce(time_ok, false)) AS bad
                      FROM (SELECT *, """ + sqlparts.date_expr("date_text", DEFAULT_YEAR) + """ AS date,
                                   """ + sqlparts.time_ok_expr("time") + """ AS time_ok FROM routed))
                GROUP BY snapshot_date),
resolved_days AS (SELECT snapshot_date, count(*) AS resolved
                  FROM (SELECT DISTINCT snapshot_date, seq, domain, channel, comp, ht, "at" FROM resolved)
                  GROUP BY snapshot_date),
kept_days AS (SELECT snapshot_date, count(*) AS kept FROM normalized GROUP BY snapshot_date)
SELECT r.snapshot_date, r.raw_rows, coalesce(ro.routed, 0) AS routed, coalesce(ro.quarantined, 0) AS quarantined,
       coalesce(re.resolved, 0) AS resolved, coalesce(k.kept, 0) AS kept
FROM raw_rows r LEFT JOIN routed_days ro USING (snapshot_date) LEFT JOIN resolved_days re USING (snapshot_date)
LEFT JOIN kept_days k USING (snapshot_date)
"""
