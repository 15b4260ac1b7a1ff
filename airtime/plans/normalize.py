"""Normalisation: raw guide listings to one resolved row per listing key and snapshot day.

Per raw row and domain: the teams text is split into home and away names, the
row is routed to domains whose competition aliases accept its printed
competition and whose pattern its sport label contains, its date and time
texts are validated (failures are quarantined), and channel, competition and
both teams are replaced by every alias target (a fan-out: one row per
combination).  Rows without a channel, home or away team are dropped; a null
competition target stays.  Finally each (domain, snapshot_date, channel,
comp, ht, at) keeps its row with the earliest date, then lowest seq.

Plan: the raw scan is pruned to eight columns; competition, channel and team
aliases are broadcast when their size is proven small, so every join is
map-side; the only shuffle is the keep-first aggregation, which combines
map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtime.functions.dates import listing_date, listing_date_or_fail, valid_time
from airtime.functions.text import split_teams
from airtime.operators.dedupe import keep_first
from airtime.operators.joins import resolve_alias
from airtime.operators.routing import route_to_domains
from airtime.plans import sqlparts
from airtime.sources.schemas import SNAPSHOT_COLUMNS
from airtime.sources.tables import TableSet

DEFAULT_YEAR = 2026
SNAPSHOT_KEY = ["domain", "snapshot_date", "channel", "comp", "ht", "at"]
RAW_COLUMNS = ["snapshot_date", "seq", "date", "time", "sport", "teams", "comp", "channel"]


def routed_raw(tables: TableSet, raw: DataFrame | None = None, *, with_target: bool) -> DataFrame:
    """Raw rows with their domains (and, with ``with_target``, every competition target)."""
    raw = tables.raw_listings if raw is None else raw
    rows = raw.select(*RAW_COLUMNS).where(F.col("sport").isNotNull() & F.col("comp").isNotNull())
    return route_to_domains(rows, tables.comp_aliases, bound_rows=tables.alias_rows("comp_aliases"),
                            with_target=with_target)


def parsed_routed(tables: TableSet, raw: DataFrame | None = None, year: int = DEFAULT_YEAR,
                  strict_dates: bool = False) -> DataFrame:
    """Routed rows (one per competition target) with parsed date, time check and split teams.

    With ``strict_dates`` a routed row whose date text does not parse fails
    the job instead of being quarantined.
    """
    rows = routed_raw(tables, raw, with_target=True)
    ht, at = split_teams("teams")
    parse = listing_date_or_fail if strict_dates else listing_date
    # Generated rather than selected: filters on selected texts would be moved down to the scan, and parse every text twice.
    parsed = F.inline(F.array(F.struct(
        parse("date", year).alias("parsed_date"), F.coalesce(valid_time("time"), F.lit(False)).alias("time_ok"),
        ht.alias("ht_text"), at.alias("at_text"))))
    return rows.select("*", parsed).select(
        "domain", "snapshot_date", "seq", F.col("date").alias("date_text"), F.col("parsed_date").alias("date"), "time",
        "time_ok", "sport", "teams", F.col("comp_target").alias("comp"), "channel", "ht_text", "at_text",
    )


def usable(parsed: DataFrame) -> DataFrame:
    """Parsed routed rows whose date and time parse and whose teams text splits in two."""
    rows = parsed.where(F.col("date").isNotNull() & F.col("time_ok"))
    return rows.where(F.col("ht_text").isNotNull() & F.col("at_text").isNotNull())


def resolve_parsed(tables: TableSet, parsed: DataFrame) -> DataFrame:
    """Channel and both teams of usable parsed rows replaced by every alias target (inner joins)."""
    channels = tables.channel_aliases.where(F.col("target").isNotNull())
    teams = tables.team_aliases.where(F.col("target").isNotNull())
    team_rows = tables.alias_rows("team_aliases")
    rows = resolve_alias(usable(parsed), channels, "channel", bound_rows=tables.alias_rows("channel_aliases"),
                         how="inner")
    rows = resolve_alias(rows, teams, "ht", source="ht_text", scope="domain", bound_rows=team_rows, how="inner")
    rows = resolve_alias(rows, teams, "at", source="at_text", scope="domain", bound_rows=team_rows, how="inner")
    return rows.select(*SNAPSHOT_COLUMNS)


def resolved_listings(tables: TableSet, raw: DataFrame | None = None, year: int = DEFAULT_YEAR,
                      strict_dates: bool = False) -> DataFrame:
    """Normalisation before its keep-one step: every alias combination of every usable routed row."""
    return resolve_parsed(tables, parsed_routed(tables, raw, year, strict_dates))


def normalize_listings(tables: TableSet, raw: DataFrame | None = None, year: int = DEFAULT_YEAR,
                       strict_dates: bool = False) -> DataFrame:
    """Daily snapshot rows: one per (domain, snapshot_date, channel, comp, ht, at)."""
    return keep_first(resolved_listings(tables, raw, year, strict_dates), SNAPSHOT_KEY, ["date", "seq"])


def hidden_series_games(tables: TableSet, year: int = DEFAULT_YEAR) -> DataFrame:
    """Later games of a series that keep-first hides: same teams and channel, a later date, same snapshot day.

    A key has at most one row per distinct match date, so the window below is
    bounded by the guide's horizon, not by the data volume.
    """
    dates = resolved_listings(tables, None, year).select(*SNAPSHOT_KEY, "date").distinct()
    kept = dates.withColumn("kept_date", F.min("date").over(Window.partitionBy(*SNAPSHOT_KEY)))
    hidden = kept.where(F.col("date") > F.col("kept_date"))
    return hidden.select(*SNAPSHOT_KEY, F.col("date").alias("hidden_date"), "kept_date")


NORMALIZE_LISTINGS_SQL = "WITH" + sqlparts.normalized_cte() + "\nSELECT * FROM normalized"

HIDDEN_SERIES_GAMES_SQL = "WITH" + sqlparts.resolved_cte() + """,
keys AS (SELECT DISTINCT domain, snapshot_date, channel, comp, ht, "at", date FROM resolved),
firsts AS (SELECT domain, snapshot_date, channel, comp, ht, "at", min(date) AS kept_date
           FROM keys GROUP BY ALL)
SELECT k.domain, k.snapshot_date, k.channel, k.comp, k.ht, k."at", k.date AS hidden_date, f.kept_date
FROM keys k JOIN firsts f
  ON k.domain = f.domain AND k.snapshot_date = f.snapshot_date AND k.channel = f.channel
 AND k.comp IS NOT DISTINCT FROM f.comp AND k.ht = f.ht AND k."at" = f."at"
WHERE k.date > f.kept_date
"""
