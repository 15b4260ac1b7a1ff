"""Daily snapshots as versions with validity periods, and back.

Most listings stand unchanged in the guide for days.  A version says so once:
one combination of values over an unbroken run of its domain's stored days.
Days on which a domain has no snapshot break no run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.sources.schemas import LISTING_KEY, DateType, IntegerType, StringType, StructField, StructType
from airtime.sources.store import read_or_empty

VERSION_COLUMNS = [*LISTING_KEY, "time", "sport"]

VERSIONS = StructType([
    *(StructField(name, DateType() if name == "date" else StringType()) for name in VERSION_COLUMNS),
    StructField("valid_from", DateType()), StructField("valid_to", DateType()), StructField("days", IntegerType())])


def stored_days(snapshots: DataFrame) -> DataFrame:
    """Each domain's snapshot days, numbered from 1: its own calendar."""
    days = snapshots.select("domain", "snapshot_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.partitionBy("domain").orderBy("snapshot_date")))


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """Versions of all listings; ``seq`` and repeated rows do not matter.

    Consecutive day numbers minus their rank within a listing are equal, which
    names the run they belong to.  The window's groups are the days of one listing.
    """
    days = stored_days(snapshots).select(F.col("domain").alias("__domain"), F.col("snapshot_date").alias("__day"), "day_no")
    rows = snapshots.select(*VERSION_COLUMNS, "snapshot_date").distinct()
    dated = rows.join(days, F.col("domain").eqNullSafe(F.col("__domain")) & (F.col("snapshot_date") == F.col("__day")))
    rank = F.row_number().over(Window.partitionBy(*VERSION_COLUMNS).orderBy("day_no"))
    runs = dated.withColumn("run", F.col("day_no") - rank).groupBy(*VERSION_COLUMNS, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("days"))
    return runs.drop("run")


def rebuild_days(versions: DataFrame, days: DataFrame) -> DataFrame:
    """The distinct snapshot rows (without ``seq``) of the given ``days`` (``domain``, ``snapshot_date``)."""
    covered = versions.withColumn("snapshot_date", F.explode(F.sequence("valid_from", "valid_to")))
    wanted = days.select(F.col("domain").alias("__domain"), F.col("snapshot_date").alias("__day")).distinct()
    return covered.join(wanted, F.col("domain").eqNullSafe(F.col("__domain"))
                        & (F.col("snapshot_date") == F.col("__day")), "left_semi").select(*VERSION_COLUMNS, "snapshot_date")


def write_listing_versions(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the versions of ``snapshots`` as a table sorted by listing, and return what is stored."""
    versions = listing_versions(snapshots)
    order = [*LISTING_KEY, "valid_from"]
    versions.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return read_or_empty(snapshots.sparkSession, path, VERSIONS)


LISTING_VERSIONS_SQL = """
WITH days AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY snapshot_date) AS day_no
              FROM (SELECT DISTINCT domain, snapshot_date FROM snapshots)),
dated AS (SELECT s.*, d.day_no FROM (SELECT DISTINCT domain, date, channel, comp, ht, "at", time, sport, snapshot_date
                                     FROM snapshots) s
          JOIN days d ON d.domain IS NOT DISTINCT FROM s.domain AND d.snapshot_date = s.snapshot_date),
runs AS (SELECT *, day_no - row_number() OVER (PARTITION BY domain, date, channel, comp, ht, "at", time, sport
                                               ORDER BY day_no) AS run FROM dated)
SELECT domain, date, channel, comp, ht, "at", time, sport, min(snapshot_date) AS valid_from,
       max(snapshot_date) AS valid_to, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY domain, date, channel, comp, ht, "at", time, sport, run
"""
