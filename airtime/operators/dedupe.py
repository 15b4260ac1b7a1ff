"""Deduplication operators built on grouped aggregation.

Grouping (not windows) lets Spark combine map-side before the shuffle, so a
key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row that is smallest on ``order``, ascending."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = F.min(F.struct(*order, *rest)).alias("__first")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*[F.col(c) if c in keys else F.col(f"__first.{c}").alias(c) for c in df.columns])


def keep_singletons(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` (nulls equal) occur exactly once; identical repeats count separately."""
    rest = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.any_value(F.struct(*rest)).alias("__row"))
    out = out.where(F.col("__n") == 1)
    return out.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct full rows (nulls equal) that occur two or more times, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) >= 2)
