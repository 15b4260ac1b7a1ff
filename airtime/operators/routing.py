"""Routing of listings to sport domains by competition name and sport label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import sport_matches, sport_pattern
from airtime.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def domain_list(comp_aliases: DataFrame) -> DataFrame:
    """The domains: distinct ``domain`` values of the competition aliases."""
    return comp_aliases.select("domain").where(F.col("domain").isNotNull()).distinct()


def domain_patterns(comp_aliases: DataFrame) -> DataFrame:
    return domain_list(comp_aliases).withColumn("sport_pattern", sport_pattern("domain"))


def route_to_domains(
    listings: DataFrame,
    comp_aliases: DataFrame,
    *,
    bound_rows: int,
    with_target: bool = False,
) -> DataFrame:
    """Attach ``domain`` to listings whose ``comp`` is a source of that domain's aliases and whose sport fits it.

    With ``with_target`` the join keeps every alias target as ``comp_target``
    (one row per target); otherwise one row per listing and domain.
    """
    cols = ["domain", "source", "target"] if with_target else ["domain", "source"]
    side = comp_aliases.select(*cols).where(F.col("domain").isNotNull() & F.col("source").isNotNull())
    if bound_rows <= DEFAULT_BROADCAST_ROWS:
        side = side.coalesce(1)
    side = side.distinct()
    side = side.withColumnRenamed("source", "__comp_source")
    if with_target:
        side = side.withColumnRenamed("target", "comp_target")
    joined = listings.join(broadcast_if_small(side, bound_rows), F.col("comp") == F.col("__comp_source"), "inner")
    return joined.where(sport_matches("sport", "domain")).drop("__comp_source")
