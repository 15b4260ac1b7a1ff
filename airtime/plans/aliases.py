"""Reports over the alias tables and how raw listings resolve through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import split_teams
from airtime.operators.components import connected_components
from airtime.operators.routing import route_to_domains
from airtime.session import broadcast_if_small
from airtime.sources.tables import TableSet


def alias_catalog(tables: TableSet) -> DataFrame:
    """The three alias tables as one table of distinct (kind, domain, source, target) rows."""
    channel = tables.channel_aliases.select(
        F.lit("channel").alias("kind"), F.lit(None).cast("string").alias("domain"), "source", "target")
    comp = tables.comp_aliases.select(F.lit("comp").alias("kind"), "domain", "source", "target")
    team = tables.team_aliases.select(F.lit("team").alias("kind"), "domain", "source", "target")
    return channel.unionByName(comp).unionByName(team).distinct()


def alias_conflicts(tables: TableSet) -> DataFrame:
    rows = alias_catalog(tables).where(F.col("target").isNotNull())
    out = rows.groupBy("kind", "domain", "source").agg(F.array_sort(F.collect_list("target")).alias("targets"))
    out = out.withColumn("n", F.size("targets"))
    return out.where(F.col("n") >= 2)


def channel_fanout(tables: TableSet) -> DataFrame:
    """Per slug seen in raw listings: its row count and every canonical channel it resolves to."""
    seen = tables.raw_listings.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    targets = tables.channel_aliases.where(F.col("target").isNotNull()).select("source", "target").distinct()
    targets = targets.groupBy("source").agg(F.array_sort(F.collect_list("target")).alias("targets"))
    targets = broadcast_if_small(targets, tables.alias_rows("channel_aliases"))
    out = seen.join(targets, seen["channel"] == targets["source"], "left")
    return out.select("channel", "raw_rows", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"))


def unresolved_names(tables: TableSet) -> DataFrame:
    """Channel and team names of routed listings that no alias resolves, with the listings they block."""
    routed = route_to_domains(
        tables.raw_listings.select("snapshot_date", "seq", "sport", "comp", "teams", "channel"),
        tables.comp_aliases, bound_rows=tables.alias_rows("comp_aliases"))
    ht, at = split_teams("teams")
    listings = routed.select("snapshot_date", "seq", "domain", "channel", ht.alias("ht"), at.alias("at")).distinct()
    channels = tables.channel_aliases.where(F.col("target").isNotNull()).select(
        F.col("source").alias("channel")).distinct().withColumn("__channel_ok", F.lit(True))
    teams = tables.team_aliases.where(F.col("target").isNotNull()).select("domain", F.col("source").alias("name")).distinct()
    flagged = listings.join(broadcast_if_small(channels, tables.alias_rows("channel_aliases")), "channel", "left")
    team_rows = tables.alias_rows("team_aliases")
    for side in ("ht", "at"):
        ok = teams.withColumnRenamed("name", side).withColumn(f"__{side}_ok", F.lit(True))
        flagged = flagged.join(broadcast_if_small(ok, team_rows), ["domain", side], "left")
    names = F.array_compact(F.array(
        F.when(F.col("__channel_ok").isNull(), F.struct(F.lit("channel").alias("kind"), F.col("channel").alias("name"))),
        F.when(F.col("__ht_ok").isNull() & F.col("ht").isNotNull(), F.struct(F.lit("team").alias("kind"), F.col("ht").alias("name"))),
        F.when(F.col("__at_ok").isNull() & F.col("at").isNotNull(), F.struct(F.lit("team").alias("kind"), F.col("at").alias("name"))),
    ))
    blocked = flagged.select("domain", F.explode(F.array_distinct(names)).alias("n")).select("domain", "n.kind", "n.name")
    return blocked.groupBy("domain", "kind", "name").agg(F.count(F.lit(1)).alias("rows"))


def team_alias_components(tables: TableSet) -> DataFrame:
    edges = tables.team_aliases.select("domain", F.col("source").alias("a"), F.coalesce("target", "source").alias("b"))
    return connected_components(edges.where(F.col("a").isNotNull()), ["domain"])


def channel_alias_components(tables: TableSet) -> DataFrame:
    edges = tables.channel_aliases.select(F.col("source").alias("a"), F.coalesce("target", "source").alias("b"))
    return connected_components(edges.where(F.col("a").isNotNull()), [])


ALIAS_CATALOG_SQL = """
SELECT DISTINCT 'channel' AS kind, CAST(NULL AS VARCHAR) AS domain, source, target FROM channel_aliases
UNION
SELECT DISTINCT 'comp', domain, source, target FROM comp_aliases
UNION
SELECT DISTINCT 'team', domain, source, target FROM team_aliases
"""

ALIAS_CONFLICTS_SQL = "WITH cat AS (" + ALIAS_CATALOG_SQL + """)
SELECT kind, domain, source, list_sort(list(DISTINCT target)) AS targets, CAST(count(DISTINCT target) AS INTEGER) AS n
FROM cat WHERE target IS NOT NULL
GROUP BY kind, domain, source HAVING count(DISTINCT target) >= 2
"""

CHANNEL_FANOUT_SQL = """
WITH seen AS (SELECT channel, count(*) AS raw_rows FROM raw_listings WHERE channel IS NOT NULL GROUP BY channel),
t AS (SELECT source, list_sort(list(DISTINCT target)) AS targets FROM channel_aliases
      WHERE target IS NOT NULL GROUP BY source)
SELECT s.channel, s.raw_rows, coalesce(t.targets, CAST([] AS VARCHAR[])) AS targets
FROM seen s LEFT JOIN t ON s.channel = t.source
"""

UNRESOLVED_NAMES_SQL = """
WITH routed AS (
    SELECT DISTINCT r.snapshot_date, r.seq, ca.domain, r.channel,
           CASE WHEN strpos(replace(r.teams, ' vs. ', ' - '), ' - ') > 0
                THEN substr(replace(r.teams, ' vs. ', ' - '), 1, strpos(replace(r.teams, ' vs. ', ' - '), ' - ') - 1)
                ELSE replace(r.teams, ' vs. ', ' - ') END AS ht,
           CASE WHEN strpos(replace(r.teams, ' vs. ', ' - '), ' - ') > 0
                THEN substr(replace(r.teams, ' vs. ', ' - '), strpos(replace(r.teams, ' vs. ', ' - '), ' - ') + 3)
                END AS "at"
    FROM raw_listings r JOIN (SELECT DISTINCT domain, source FROM comp_aliases WHERE domain IS NOT NULL) ca
      ON r.comp = ca.source
    WHERE contains(r.sport, CASE WHEN contains(ca.domain, 'Football') THEN 'Football' ELSE ca.domain END)),
ch AS (SELECT DISTINCT source FROM channel_aliases WHERE target IS NOT NULL),
tm AS (SELECT DISTINCT domain, source FROM team_aliases WHERE target IS NOT NULL),
names AS (
    SELECT snapshot_date, seq, domain, 'channel' AS kind, channel AS name FROM routed
    WHERE channel NOT IN (SELECT source FROM ch)
    UNION
    SELECT snapshot_date, seq, domain, 'team', ht FROM routed r
    WHERE ht IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tm WHERE tm.domain = r.domain AND tm.source = r.ht)
    UNION
    SELECT snapshot_date, seq, domain, 'team', "at" FROM routed r
    WHERE "at" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tm WHERE tm.domain = r.domain AND tm.source = r."at"))
SELECT domain, kind, name, count(*) AS rows FROM names GROUP BY domain, kind, name
"""

_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
    SELECT {scope} source AS a, coalesce(target, source) AS b FROM {table} WHERE source IS NOT NULL
    UNION SELECT {scope} coalesce(target, source), source FROM {table} WHERE source IS NOT NULL
    UNION SELECT {scope} source, source FROM {table} WHERE source IS NOT NULL
    UNION SELECT {scope} target, target FROM {table} WHERE source IS NOT NULL AND target IS NOT NULL),
reach AS (
    SELECT {scope} a AS name, b AS other FROM edges
    UNION
    SELECT {rscope} r.name, e.b FROM reach r JOIN edges e ON {join} r.other = e.a),
comp AS (SELECT {scope} name, min(other) AS component FROM reach GROUP BY {scope} name)
SELECT {scope} name, component, count(*) OVER (PARTITION BY {scope} component) AS size FROM comp
"""

TEAM_ALIAS_COMPONENTS_SQL = _COMPONENTS_SQL.format(
    scope="domain,", rscope="r.domain,", join="r.domain = e.domain AND", table="team_aliases")

CHANNEL_ALIAS_COMPONENTS_SQL = _COMPONENTS_SQL.format(scope="", rscope="", join="", table="channel_aliases").replace(
    "PARTITION BY  component", "PARTITION BY component")


def alias_usage(tables: TableSet) -> DataFrame:
    """Per distinct alias row, how many raw listings carry its source name where it applies.

    Channel aliases apply to every listing of that slug; competition and team
    aliases to listings routed to their domain (teams as split from the
    listing's teams text).  A row with no use has ``listings`` 0: a candidate
    for removal, or a spelling the guides no longer print.
    """
    raw = tables.raw_listings.select("snapshot_date", "seq", "channel", "sport", "comp", "teams").distinct()
    channel_use = raw.where(F.col("channel").isNotNull()).groupBy(F.col("channel").alias("source")).agg(
        F.count(F.lit(1)).alias("listings")).select(F.lit("channel").alias("kind"), F.lit(None).cast("string").alias("domain"),
                                                    "source", "listings")
    routed = route_to_domains(raw, tables.comp_aliases, bound_rows=tables.alias_rows("comp_aliases"))
    comp_use = routed.groupBy("domain", F.col("comp").alias("source")).agg(F.count(F.lit(1)).alias("listings"))
    comp_use = comp_use.select(F.lit("comp").alias("kind"), "domain", "source", "listings")
    ht, at = split_teams("teams")
    names = routed.select("snapshot_date", "seq", "domain", F.explode(F.array_distinct(F.array_compact(F.array(ht, at)))).alias("source"))
    team_use = names.groupBy("domain", "source").agg(F.count(F.lit(1)).alias("listings"))
    team_use = team_use.select(F.lit("team").alias("kind"), "domain", "source", "listings")
    use = channel_use.unionByName(comp_use).unionByName(team_use)
    rows = alias_catalog(tables)
    cond = (rows["kind"] == use["kind"]) & (rows["source"] == use["source"]) & rows["domain"].eqNullSafe(use["domain"])
    joined = rows.join(use, cond, "left")
    return joined.select(rows["kind"], rows["domain"], rows["source"], rows["target"],
                         F.coalesce(use["listings"], F.lit(0)).alias("listings"))


ALIAS_USAGE_SQL = "WITH cat AS (" + ALIAS_CATALOG_SQL + """),
raw AS (SELECT DISTINCT snapshot_date, seq, channel, sport, comp, teams FROM raw_listings),
routed AS (SELECT r.*, ca.domain FROM raw r
           JOIN (SELECT DISTINCT domain, source FROM comp_aliases WHERE domain IS NOT NULL) ca ON r.comp = ca.source
           WHERE contains(r.sport, CASE WHEN contains(ca.domain, 'Football') THEN 'Football' ELSE ca.domain END)),
teams AS (SELECT DISTINCT snapshot_date, seq, domain, name FROM (
            SELECT snapshot_date, seq, domain,
                   CASE WHEN strpos(replace(teams, ' vs. ', ' - '), ' - ') > 0
                        THEN substr(replace(teams, ' vs. ', ' - '), 1, strpos(replace(teams, ' vs. ', ' - '), ' - ') - 1)
                        ELSE replace(teams, ' vs. ', ' - ') END AS name FROM routed
            UNION ALL
            SELECT snapshot_date, seq, domain,
                   CASE WHEN strpos(replace(teams, ' vs. ', ' - '), ' - ') > 0
                        THEN substr(replace(teams, ' vs. ', ' - '), strpos(replace(teams, ' vs. ', ' - '), ' - ') + 3)
                        END FROM routed)
          WHERE name IS NOT NULL),
use AS (
    SELECT 'channel' AS kind, CAST(NULL AS VARCHAR) AS domain, channel AS source, count(*) AS listings
    FROM raw WHERE channel IS NOT NULL GROUP BY channel
    UNION ALL SELECT 'comp', domain, comp, count(*) FROM routed GROUP BY domain, comp
    UNION ALL SELECT 'team', domain, name, count(*) FROM teams GROUP BY domain, name)
SELECT c.kind, c.domain, c.source, c.target, coalesce(u.listings, 0) AS listings
FROM cat c LEFT JOIN use u ON c.kind = u.kind AND c.source = u.source AND c.domain IS NOT DISTINCT FROM u.domain
"""
