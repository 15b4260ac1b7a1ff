"""Suggestions for missing alias rows, inferred from catalog events that fit the rest of a listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.dates import listing_date
from airtime.functions.text import split_teams
from airtime.operators.joins import resolve_alias
from airtime.operators.routing import domain_patterns
from airtime.plans import sqlparts
from airtime.plans.normalize import DEFAULT_YEAR, routed_raw
from airtime.plans.raw import unrouted_competitions
from airtime.session import broadcast_if_small
from airtime.sources.tables import TableSet

EVENT = ["comp", "date", "ht", "at"]


def _known_teams(tables: TableSet) -> DataFrame:
    return tables.team_aliases.where(F.col("target").isNotNull())


def _printed(listings: DataFrame, year: int) -> list[Column]:
    """A listing's match date and printed team names."""
    ht, at = split_teams(listings["teams"])
    return [listing_date(listings["date"], year).alias("date"), ht.alias("ht"), at.alias("at")]


def alias_suggestions(tables: TableSet, year: int = DEFAULT_YEAR) -> DataFrame:
    """Candidate canonical names for team names that no alias resolves.

    Where one team of a listing is known, the catalog event of that
    competition, day and team names the other.  ``matches`` counts the events
    behind a candidate and ``rank`` orders a name's candidates by it.
    """
    routed = routed_raw(tables, with_target=True)
    rows = routed.select("domain", F.col("comp_target").alias("comp"), *_printed(routed, year)).where(
        F.col("comp").isNotNull() & F.col("date").isNotNull() & F.col("ht").isNotNull() & F.col("at").isNotNull()).distinct()
    known, bound = _known_teams(tables), tables.alias_rows("team_aliases")
    for side in ("ht", "at"):
        rows = resolve_alias(rows.withColumn(f"{side}_known", F.lit(None).cast("string")), known, f"{side}_known",
                             source=side, scope="domain", bound_rows=bound)
    half = F.when(F.col("ht_known").isNull(), F.struct(
        F.lit("ht").alias("side"), F.col("ht").alias("name"), F.col("at_known").alias("other"))).otherwise(F.struct(
            F.lit("at").alias("side"), F.col("at").alias("name"), F.col("ht_known").alias("other")))
    asked = rows.where(F.col("ht_known").isNull() != F.col("at_known").isNull()).select(
        "domain", "comp", "date", half.alias("half")).select("domain", "comp", "date", "half.*").distinct()
    # Each event answers for either side, so one join by competition, day, side and known team serves both.
    events = tables.event_catalog.select(*EVENT).distinct().select(*EVENT, F.inline(F.array(
        F.struct(F.lit("ht").alias("side"), F.col("at").alias("other"), F.col("ht").alias("candidate")),
        F.struct(F.lit("at").alias("side"), F.col("ht").alias("other"), F.col("at").alias("candidate")))))
    backed = asked.join(events, ["comp", "date", "side", "other"]).select("domain", "name", "candidate", *EVENT).distinct()
    counts = backed.groupBy("domain", "name", "candidate").agg(F.count(F.lit(1)).alias("matches"))
    order = Window.partitionBy("domain", "name").orderBy(F.desc("matches"), "candidate")
    return counts.withColumn("rank", F.row_number().over(order))


def competition_suggestions(tables: TableSet, year: int = DEFAULT_YEAR) -> DataFrame:
    """Domains and canonical competitions for printed competition names that no domain accepts.

    Both teams of a listing are looked up in every domain its sport fits; a
    catalog event between them on that day gives the competition.  ``known``
    says that the domain already has it under another printed name.
    """
    raw = tables.raw_listings.where(F.col("sport").isNotNull() & F.col("comp").isNotNull())
    rows = raw.select("sport", F.col("comp").alias("printed"), *_printed(raw, year)).where(
        F.col("date").isNotNull() & F.col("ht").isNotNull() & F.col("at").isNotNull()).distinct()
    unrouted = unrouted_competitions(tables).select("sport", F.col("comp").alias("printed"))
    domains = domain_patterns(tables.comp_aliases).select(F.collect_list(F.struct("domain", "sport_pattern"))).scalar()
    rows = rows.join(unrouted, ["sport", "printed"], "left_semi").select("*", F.inline(domains)).where(
        F.col("sport").contains(F.col("sport_pattern")))
    known, bound = _known_teams(tables), tables.alias_rows("team_aliases")
    for side in ("ht", "at"):
        rows = resolve_alias(rows, known, side, scope="domain", bound_rows=bound, how="inner")
    events = tables.event_catalog.where(F.col("comp").isNotNull()).select(
        F.col("comp").alias("candidate"), "date", "ht", "at").distinct()
    backed = rows.join(events, ["date", "ht", "at"]).select(
        "sport", F.col("printed").alias("comp"), "domain", "candidate", "date", "ht", "at").distinct()
    counts = backed.groupBy("sport", "comp", "domain", "candidate").agg(F.count(F.lit(1)).alias("matches"))
    targets = tables.comp_aliases.where(F.col("target").isNotNull()).select(
        "domain", F.col("target").alias("candidate")).distinct().withColumn("__known", F.lit(True))
    return counts.join(broadcast_if_small(targets, tables.alias_rows("comp_aliases")), ["domain", "candidate"], "left").select(
        "sport", "comp", "domain", "candidate", "matches", F.col("__known").isNotNull().alias("known"))


_TEAMS = "(SELECT DISTINCT domain, source, target FROM team_aliases WHERE target IS NOT NULL)"
_PARTS = (f"{sqlparts.date_expr('r.date', DEFAULT_YEAR)} AS date, {sqlparts.home_expr('r.teams')} AS ht, "
          f"{sqlparts.away_expr('r.teams')} AS \"at\"")

ALIAS_SUGGESTIONS_SQL = f"""
WITH rows AS (
    SELECT DISTINCT ca.domain, ca.target AS comp, {_PARTS}
    FROM raw_listings r JOIN comp_aliases ca ON r.comp = ca.source
    WHERE {sqlparts.sport_ok_expr('r.sport', 'ca.domain')}),
known AS (
    SELECT r.*, h.target AS ht_known, a.target AS at_known
    FROM rows r LEFT JOIN {_TEAMS} h ON r.domain = h.domain AND r.ht = h.source
    LEFT JOIN {_TEAMS} a ON r.domain = a.domain AND r."at" = a.source
    WHERE r.ht IS NOT NULL AND r."at" IS NOT NULL),
backed AS (
    SELECT k.domain, k.ht AS name, e.ht AS candidate, e.comp, e.date, e.ht, e."at" FROM known k JOIN event_catalog e
      ON k.comp = e.comp AND k.date = e.date AND k.at_known = e."at" WHERE k.ht_known IS NULL
    UNION
    SELECT k.domain, k."at", e."at", e.comp, e.date, e.ht, e."at" FROM known k JOIN event_catalog e
      ON k.comp = e.comp AND k.date = e.date AND k.ht_known = e.ht WHERE k.at_known IS NULL),
counts AS (SELECT domain, name, candidate, count(*) AS matches FROM backed GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY domain, name ORDER BY matches DESC, candidate) AS INTEGER) AS rank
FROM counts
"""

COMPETITION_SUGGESTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT domain FROM comp_aliases WHERE domain IS NOT NULL),
rows AS (
    SELECT DISTINCT r.sport, r.comp, d.domain, {_PARTS}
    FROM raw_listings r JOIN d ON {sqlparts.sport_ok_expr('r.sport', 'd.domain')}
    WHERE r.comp IS NOT NULL AND (r.sport, r.comp) NOT IN (
        SELECT (r2.sport, r2.comp) FROM raw_listings r2 JOIN comp_aliases ca ON r2.comp = ca.source
        WHERE {sqlparts.sport_ok_expr('r2.sport', 'ca.domain')})),
backed AS (
    SELECT DISTINCT r.sport, r.comp, r.domain, e.comp AS candidate, e.date, e.ht, e."at"
    FROM rows r JOIN {_TEAMS} h ON r.domain = h.domain AND r.ht = h.source
    JOIN {_TEAMS} a ON r.domain = a.domain AND r."at" = a.source
    JOIN event_catalog e ON r.date = e.date AND h.target = e.ht AND a.target = e."at")
SELECT sport, comp, domain, candidate, count(*) AS matches,
       (domain, candidate) IN (SELECT (domain, target) FROM comp_aliases WHERE domain IS NOT NULL AND target IS NOT NULL) AS known
FROM backed GROUP BY sport, comp, domain, candidate
"""
