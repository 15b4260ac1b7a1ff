"""Listing order and row numbers within a snapshot.

Snapshots are ordered by match date, competition and home team, nulls last,
with seq (source order) breaking ties.  Row numbers restart at 0 for each
(domain, snapshot_date).  They are computed without gathering a whole
snapshot in one task: the rows are range-sorted, each task counts its rows
per snapshot, a small table of those counts gives each task's starting
offset per snapshot, and rows are numbered within their task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.session import checkpoint_root

GROUP = ["domain", "snapshot_date"]


def listing_order() -> list:
    return [F.col("date").asc_nulls_last(), F.col("comp").asc_nulls_last(), F.col("ht").asc_nulls_last(),
            F.col("seq").asc_nulls_last(), F.col("channel").asc_nulls_last(), F.col("at").asc_nulls_last()]


def sort_listings(df: DataFrame) -> DataFrame:
    """Rows in listing order within each (domain, snapshot_date)."""
    return df.orderBy(*[F.col(c) for c in GROUP], *listing_order())


def number_rows(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Zero-based position of each row in listing order within its (domain, snapshot_date)."""
    checkpoint_root(df.sparkSession)
    ordered = sort_listings(df).withColumn("__part", F.spark_partition_id())
    # The sorted rows and their task numbers are fixed once, so counts and rows agree.
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy(*GROUP, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*GROUP).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    within = Window.partitionBy("__part", *GROUP).orderBy(*listing_order())
    numbered = ordered.join(offsets, [*GROUP, "__part"]).withColumn(
        name, F.col("__offset") + F.row_number().over(within) - 1)
    return numbered.drop("__part", "__offset")
