"""Alias resolution: many-to-many equi-joins from printed names to canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def distinct_aliases(aliases: DataFrame, scoped: bool, small: bool = False) -> DataFrame:
    """Distinct alias rows named ``__alias_domain``, ``__alias_source``, ``__alias_target``.

    A repeated alias row would only multiply listings.  A side known to be
    small is deduplicated in one task, which saves a shuffle before it is
    broadcast.
    """
    cols = [F.col("source").alias("__alias_source"), F.col("target").alias("__alias_target")]
    if scoped:
        cols.insert(0, F.col("domain").alias("__alias_domain"))
    rows = aliases.select(*cols)
    return (rows.coalesce(1) if small else rows).distinct()


def resolve_alias(
    df: DataFrame,
    aliases: DataFrame,
    column: str,
    *,
    bound_rows: int,
    source: str | None = None,
    scope: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Replace ``source`` (default ``column``) by every matching alias target, one row per target.

    ``scope`` names a column of ``df`` that must also equal the alias row's
    ``domain``.  With ``how="left"`` an unmatched name gives a null target; with
    ``how="inner"`` it drops the row.  The alias side is broadcast when
    ``bound_rows`` proves it small, and shuffled otherwise.
    """
    source = source or column
    small = bound_rows <= DEFAULT_BROADCAST_ROWS
    side = distinct_aliases(aliases, scoped=scope is not None, small=small)
    keys = ["__alias_source"] + (["__alias_domain"] if scope is not None else [])
    cond = F.col(source) == F.col("__alias_source")
    if scope is not None:
        cond = cond & (F.col(scope) == F.col("__alias_domain"))
    if not small:
        # Too large to broadcast: first cut the alias table down to the names that
        # occur.  Those are few, so adaptive execution can broadcast the result and
        # a name carried by a large share of the rows never gathers in one task.
        names = df.select(F.col(source).alias("__alias_source"),
                          *([F.col(scope).alias("__alias_domain")] if scope is not None else []))
        side = side.join(names.distinct(), keys, "left_semi")
    joined = df.join(broadcast_if_small(side, bound_rows), cond, how)
    out = [F.col("__alias_target").alias(column) if c == column else F.col(c) for c in df.columns]
    if column not in df.columns:
        out.append(F.col("__alias_target").alias(column))
    return joined.select(*out)
