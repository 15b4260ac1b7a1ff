"""The snapshot store: stored history with recomputed days replaced whole.

A snapshot day that has raw listings is rebuilt from them by normalisation,
for every domain, even when that leaves it empty; other stored days are kept
exactly as stored, repeats included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.routing import domain_list
from airtime.plans import sqlparts
from airtime.plans.normalize import normalize_listings
from airtime.plans.raw import raw_quarantine
from airtime.sources import schemas
from airtime.sources.csv_layout import export_snapshots
from airtime.sources.store import days_of, overwrite_days, read_or_empty
from airtime.sources.tables import TableSet



def snapshot_order() -> list:
    """Order of rows in written snapshot files: domain, then date, comp, ht with nulls last."""
    return [F.col("domain"), F.col("date").asc_nulls_last(), F.col("comp").asc_nulls_last(),
            F.col("ht").asc_nulls_last(), F.col("seq")]


def merged_snapshot_store(tables: TableSet, raw: DataFrame | None = None) -> DataFrame:
    raw = tables.raw_listings if raw is None else raw
    raw_days = raw.select("snapshot_date").distinct()
    kept = tables.snapshots.join(raw_days, "snapshot_date", "left_anti").select(*schemas.SNAPSHOT_COLUMNS)
    return kept.unionByName(normalize_listings(tables, raw))


def write_snapshot_days(snapshots: DataFrame, store_path: str, days) -> None:
    """Overwrite the store's partitions of ``days`` with ``snapshots``, each file in listing order."""
    overwrite_days(snapshots.select(*schemas.SNAPSHOT_COLUMNS), store_path, "snapshot_date", days, snapshot_order())


def upsert_snapshot_days(tables: TableSet, store_path: str, raw: DataFrame | None = None) -> DataFrame:
    """Normalise every raw day and replace those days in the store; returns the store's contents."""
    raw = tables.raw_listings if raw is None else raw
    write_snapshot_days(normalize_listings(tables, raw), store_path, days_of(raw, "snapshot_date"))
    return read_or_empty(tables.spark, store_path, schemas.SNAPSHOTS).select(*schemas.SNAPSHOT_COLUMNS)


def load_snapshot_store(snapshots: DataFrame, store_path: str) -> None:
    """Seed a store from stored snapshot history (every day written as stored)."""
    write_snapshot_days(snapshots, store_path, days_of(snapshots, "snapshot_date"))


def export_normalized_days(tables: TableSet, path: str) -> DataFrame:
    """Export the normalised snapshot of every domain and raw day as CSV, empty ones too, and count the rows."""
    days = tables.read("raw_listings").select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    # The days of the calendar against the list of domains: one cell for each file, not for each listing.
    domains = domain_list(tables.comp_aliases).agg(F.collect_list("domain").alias("domains")).scalar()
    cells = days.select("snapshot_date", F.explode(domains).alias("domain"))
    return export_snapshots(normalize_listings(tables), path, cells)


SNAPSHOT_FILES_SQL = "WITH" + sqlparts.normalized_cte() + """
SELECT d.domain, r.snapshot_date, d.domain || '/logs/scraped_' || strftime(r.snapshot_date, '%Y_%m_%d') || '_df.csv' AS file,
       count(n.seq) AS listings
FROM (SELECT DISTINCT domain FROM comp_aliases WHERE domain IS NOT NULL) d
CROSS JOIN (SELECT DISTINCT snapshot_date FROM raw_listings WHERE snapshot_date IS NOT NULL) r
LEFT JOIN normalized n ON n.domain = d.domain AND n.snapshot_date = r.snapshot_date
GROUP BY d.domain, r.snapshot_date
"""

MERGED_SNAPSHOT_STORE_SQL = "WITH" + sqlparts.normalized_cte() + """
SELECT domain, snapshot_date, seq, date, time, sport, channel, comp, ht, "at" FROM snapshots
WHERE snapshot_date NOT IN (SELECT snapshot_date FROM raw_listings WHERE snapshot_date IS NOT NULL)
UNION ALL
SELECT * FROM normalized
"""


QUARANTINE = schemas.StructType([
    schemas.StructField("seq", schemas.LongType()), schemas.StructField("reason", schemas.StringType()),
    schemas.StructField("snapshot_date", schemas.DateType())])


def store_quarantine(raw: DataFrame, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Overwrite the quarantined rows of the days of ``raw``, with their reason, and return them."""
    days = days_of(raw, "snapshot_date") if days is None else days
    overwrite_days(raw_quarantine(raw).select("seq", "reason", "snapshot_date"), path, "snapshot_date", days, [F.col("seq")])
    stored = read_or_empty(raw.sparkSession, path, QUARANTINE).where(F.col("snapshot_date").isin(days))
    return stored.select("snapshot_date", "seq", "reason")


def run_normalize_days(tables: TableSet, store: str, raw: DataFrame | None = None) -> DataFrame:
    """Normalise every day of ``raw``: write its quarantined rows with their reason, then its snapshots.

    Both tables are overwritten day by day (``quarantine`` and ``snapshots``
    below ``store``), so a rerun leaves them unchanged and a day that no longer
    has rows is emptied.  Returns the stored snapshots of those days.
    """
    raw = tables.raw_listings if raw is None else raw
    days = days_of(raw, "snapshot_date")
    store_quarantine(raw, f"{store}/quarantine", days)
    write_snapshot_days(normalize_listings(tables, raw), f"{store}/snapshots", days)
    stored = read_or_empty(tables.spark, f"{store}/snapshots", schemas.SNAPSHOTS)
    return stored.where(F.col("snapshot_date").isin(days)).select(*schemas.SNAPSHOT_COLUMNS)
