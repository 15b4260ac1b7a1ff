"""The older single-sport change check and its two counters.

It resolves one day's listings of one domain with strict (inner) alias
joins, adds two stored snapshot days of that domain, and keeps rows whose
concatenated (channel, ht, at) key occurs exactly once; rows dated on the two
previous days are then dropped.  Unlike the current check there is no
per-day dedupe, no ``" vs. "`` normalisation, no time check, and both sport
labels of rugby are accepted by exact match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.dates import listing_date
from airtime.functions.text import concat_key, split_teams
from airtime.operators.dedupe import keep_singletons
from airtime.operators.joins import resolve_alias
from airtime.plans import sqlparts
from airtime.plans.normalize import DEFAULT_YEAR
from airtime.plans.reconcile import classify, match_events
from airtime.session import broadcast_if_small
from airtime.sources.store import overwrite_days, read_or_empty
from airtime.sources.tables import TableSet

LEGACY_DOMAIN = "Rugby Union"
LEGACY_RUN_DATE = dt.date(2026, 3, 1)
LEGACY_SPORTS = ["Rugby Union", "Rugby League"]
LEGACY_COLUMNS = ["snapshot_date", "date", "time", "sport", "channel", "comp", "ht", "at"]


def legacy_rows(tables: TableSet, domain: str = LEGACY_DOMAIN, run_date: dt.date = LEGACY_RUN_DATE,
                year: int = DEFAULT_YEAR) -> DataFrame:
    """Legacy change rows with ``seq`` and ``domain`` kept for matching."""
    comp_aliases = tables.comp_aliases.where(F.col("domain") == domain)
    team_aliases = tables.team_aliases.where(F.col("domain") == domain)
    sources = comp_aliases.select(F.col("source").alias("comp")).distinct()
    today = tables.raw_listings.where(F.col("snapshot_date") == F.lit(run_date))
    today = today.join(broadcast_if_small(sources, tables.alias_rows("comp_aliases")), "comp", "left_semi")
    ht, at = split_teams("teams", normalize_vs=False)
    today = today.select("snapshot_date", "seq", listing_date("date", year).alias("date"), "time", "sport", "channel",
                         "comp", ht.alias("ht"), at.alias("at"), F.lit(domain).alias("domain"))
    today = today.where(F.col("date").isNotNull() & F.col("sport").isin(LEGACY_SPORTS))
    resolve = dict(how="inner")
    today = resolve_alias(today, tables.channel_aliases.where(F.col("target").isNotNull()), "channel",
                          bound_rows=tables.alias_rows("channel_aliases"), **resolve)
    today = resolve_alias(today, comp_aliases.where(F.col("target").isNotNull()), "comp", scope="domain",
                          bound_rows=tables.alias_rows("comp_aliases"), **resolve)
    team_rows = tables.alias_rows("team_aliases")
    live_teams = team_aliases.where(F.col("target").isNotNull())
    today = resolve_alias(today, live_teams, "ht", scope="domain", bound_rows=team_rows, **resolve)
    today = resolve_alias(today, live_teams, "at", scope="domain", bound_rows=team_rows, **resolve)
    first = run_date - dt.timedelta(days=2)
    stored = tables.snapshots.where(
        (F.col("domain") == domain)
        & F.col("snapshot_date").between(F.lit(first), F.lit(run_date - dt.timedelta(days=1))))
    rows = today.unionByName(stored.select(*today.columns))
    rows = rows.withColumn("__key", concat_key("channel", "ht", "at"))
    singles = keep_singletons(rows, ["__key"]).drop("__key")
    recent = [F.lit(run_date - dt.timedelta(days=k)) for k in (1, 2)]
    return singles.where(~F.col("date").isin(*recent))


def legacy_changes(tables: TableSet, domain: str = LEGACY_DOMAIN, run_date: dt.date = LEGACY_RUN_DATE) -> DataFrame:
    return legacy_rows(tables, domain, run_date).select(*LEGACY_COLUMNS)


def legacy_summary(tables: TableSet, domain: str = LEGACY_DOMAIN, run_date: dt.date = LEGACY_RUN_DATE) -> DataFrame:
    """Submissions (added or present) and submissions net of postponed and not-found rows."""
    rows = legacy_rows(tables, domain, run_date)
    outcomes = classify(match_events(rows, tables.event_catalog), tables.broadcasts)
    submitted = F.col("outcome").isin("added", "present")
    return outcomes.agg(
        F.count_if(submitted).alias("o_count"),
        F.coalesce(F.sum(F.when(submitted, 1).when(F.col("outcome").isin("postponed", "not_found"), -1)
                         .otherwise(0)), F.lit(0)).cast("bigint").alias("count"),
    )


_LEGACY_ROWS = f"""
legacy_today AS (
    SELECT r.snapshot_date, r.seq, {sqlparts.date_expr('r.date', DEFAULT_YEAR)} AS date, r.time, r.sport,
           ch.target AS channel, ca.target AS comp, h.target AS ht, a.target AS "at"
    FROM (SELECT *, {sqlparts.home_expr('teams', False)} AS ht_text, {sqlparts.away_expr('teams', False)} AS at_text
          FROM raw_listings WHERE snapshot_date = DATE '2026-03-01'
            AND comp IN (SELECT source FROM comp_aliases WHERE domain = 'Rugby Union')) r
    JOIN (SELECT DISTINCT source, target FROM channel_aliases WHERE target IS NOT NULL) ch ON r.channel = ch.source
    JOIN (SELECT DISTINCT source, target FROM comp_aliases WHERE domain = 'Rugby Union' AND target IS NOT NULL) ca
      ON r.comp = ca.source
    JOIN (SELECT DISTINCT source, target FROM team_aliases WHERE domain = 'Rugby Union' AND target IS NOT NULL) h
      ON r.ht_text = h.source
    JOIN (SELECT DISTINCT source, target FROM team_aliases WHERE domain = 'Rugby Union' AND target IS NOT NULL) a
      ON r.at_text = a.source
    WHERE r.sport IN ('Rugby Union', 'Rugby League')
),
legacy_all AS (
    SELECT * FROM legacy_today WHERE date IS NOT NULL
    UNION ALL
    SELECT snapshot_date, seq, date, time, sport, channel, comp, ht, "at" FROM snapshots
    WHERE domain = 'Rugby Union' AND snapshot_date BETWEEN DATE '2026-02-27' AND DATE '2026-02-28'
),
legacy AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY channel || ht || "at") AS n FROM legacy_all)
    WHERE n = 1 AND date NOT IN (DATE '2026-02-28', DATE '2026-02-27')
)"""

LEGACY_CHANGES_SQL = "WITH" + _LEGACY_ROWS + """
SELECT snapshot_date, date, time, sport, channel, comp, ht, "at" FROM legacy
"""

LEGACY_SUMMARY_SQL = "WITH" + _LEGACY_ROWS + """,
matched AS (SELECT l.*, e.id_event, e.postponed FROM legacy l LEFT JOIN event_catalog e
            ON l.comp = e.comp AND l.date = e.date AND l.ht = e.ht AND l."at" = e."at")
SELECT count(*) FILTER (WHERE id_event IS NOT NULL AND postponed IS DISTINCT FROM 'yes') AS o_count,
       count(*) FILTER (WHERE id_event IS NOT NULL AND postponed IS DISTINCT FROM 'yes')
       - count(*) FILTER (WHERE id_event IS NULL OR postponed IS NOT DISTINCT FROM 'yes') AS count
FROM matched
"""


def run_legacy_changes(tables: TableSet, store: str, domain: str = LEGACY_DOMAIN,
                       run_date: dt.date = LEGACY_RUN_DATE) -> DataFrame:
    """Save the legacy change set as its own table (``run_date`` partitions), apart from any snapshot."""
    rows = legacy_changes(tables, domain, run_date).withColumn("run_date", F.lit(run_date))
    overwrite_days(rows, f"{store}/legacy_changes", "run_date", [run_date],
                   [F.col(c) for c in ("date", "comp", "ht", "at", "channel")])
    return read_or_empty(tables.spark, f"{store}/legacy_changes", rows.schema).where(
        F.col("run_date") == F.lit(run_date)).select(*LEGACY_COLUMNS)
