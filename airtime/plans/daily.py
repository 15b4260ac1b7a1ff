"""The daily run: extract new guide pages, normalise, store the day, detect changes and reconcile.

``daily_refresh`` states a run's result as one DataFrame.  ``run_daily_refresh``
performs it against a store folder, and ``run_catch_up`` does so for every guide
day that was missed.  The store holds raw listings, snapshots, outcomes, added
broadcast pairs and audit rows, each under its day, and a ledger of what is
finished.  Later runs read from the store what earlier ones put there, and a
day that is finished is left as it is.

A run sees the broadcasts attached by earlier run dates only, never its own,
so recomputing a day gives the same outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans.changes import HISTORY_DAYS, detect_changes
from airtime.plans.normalize import RAW_COLUMNS, normalize_listings
from airtime.plans.pages import extract_listings
from airtime.plans.reconcile import DEFAULT_LOGGED_AT, reconcile
from airtime.plans.runs import finished_runs, reconcile_in_order, stored_outcomes, unfinished
from airtime.plans.store import write_snapshot_days
from airtime.sources import schemas
from airtime.sources.store import days_of, finished_days, mark_finished, overwrite_days, read_or_empty
from airtime.session import checkpoint_root
from airtime.sources.tables import TableSet

DAILY_RUN_DATE = dt.date(2026, 3, 29)

# Stages in the store's ledger of finished days.
EXTRACTED = "extracted"
NORMALIZED = "normalized"


def _window(run_date: dt.date) -> tuple[dt.date, dt.date]:
    return run_date - dt.timedelta(days=HISTORY_DAYS - 1), run_date


def daily_refresh(tables: TableSet, run_date: dt.date = DAILY_RUN_DATE, broadcasts: DataFrame | None = None) -> DataFrame:
    """What a run on ``run_date`` gives, without storing anything."""
    checkpoint_root(tables.spark)
    in_window = F.col("snapshot_date").between(*_window(run_date))
    # Parsed once: both uses below read the checkpointed rows.
    extracted = extract_listings(tables, pages=tables.guide_pages.where(in_window)).checkpoint(eager=True)
    raw = tables.raw_listings.where(in_window).select(*RAW_COLUMNS).unionByName(extracted.select(*RAW_COLUMNS))
    stored = tables.snapshots.where(in_window).join(raw.select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    history = normalize_listings(tables, raw).unionByName(stored.select(*schemas.SNAPSHOT_COLUMNS))
    attached = tables.broadcasts if broadcasts is None else broadcasts
    return reconcile(detect_changes(history, run_date), tables.event_catalog, attached)


def run_daily_refresh(tables: TableSet, store: str, run_date: dt.date = DAILY_RUN_DATE,
                      logged_at: dt.datetime = DEFAULT_LOGGED_AT) -> DataFrame:
    """Run one day against the store folder ``store`` and return the stored outcomes."""
    return run_days(tables, store, [run_date], logged_at)


def catch_up_dates(tables: TableSet) -> list[dt.date]:
    """The days with guide pages but without raw listings among the input tables, in order."""
    pages = tables.read("guide_pages").select("snapshot_date").distinct()
    return sorted(days_of(pages.join(tables.read("raw_listings"), "snapshot_date", "left_anti"), "snapshot_date"))


def run_catch_up(tables: TableSet, store: str, logged_at: dt.datetime = DEFAULT_LOGGED_AT,
                 stop_after: int | None = None) -> DataFrame:
    """Run every guide day not yet processed, in order, each run building on what earlier ones stored.

    Returns the outcomes of all those runs.  ``stop_after`` ends the call after
    that many newly finished runs; the next call goes on from there, and one
    that finds nothing left to do writes nothing.
    """
    return run_days(tables, store, catch_up_dates(tables), logged_at, stop_after)


def run_days(tables: TableSet, store: str, run_dates: list[dt.date], logged_at: dt.datetime = DEFAULT_LOGGED_AT,
             stop_after: int | None = None) -> DataFrame:
    """Bring the store up to date for ``run_dates`` and return their outcomes.

    Extraction and normalisation treat each day by itself, so each is one job
    over all days it has not finished; a page is parsed once, however many runs
    look back on its day.  The runs follow in order.
    """
    spark = tables.spark
    pending = unfinished(finished_runs(spark, store), run_dates)[:stop_after]
    if pending:
        raw_days = _store_raw_listings(tables, store, pending, logged_at)
        _store_snapshots(tables, store, raw_days)
        normalized = read_or_empty(spark, f"{store}/snapshots", schemas.SNAPSHOTS).where(
            F.col("snapshot_date").isin(raw_days))
        stored = tables.snapshots.where(F.col("snapshot_date").between(_window(pending[0])[0], pending[-1])
                                        & ~F.col("snapshot_date").isin(raw_days))
        history = normalized.select(*schemas.SNAPSHOT_COLUMNS).unionByName(stored.select(*schemas.SNAPSHOT_COLUMNS))
        reconcile_in_order(tables, history, store, pending, logged_at)
    return stored_outcomes(spark, store, run_dates)


def _store_raw_listings(tables: TableSet, store: str, run_dates: list[dt.date], logged_at: dt.datetime) -> list[dt.date]:
    """Extract the pages that the runs need and no one has extracted; returns the days that have raw listings."""
    spark = tables.spark
    window = sorted({day - dt.timedelta(days=k) for day in run_dates for k in range(HISTORY_DAYS)})
    given = set(days_of(tables.read("raw_listings").where(F.col("snapshot_date").isin(window)), "snapshot_date"))
    new = sorted(set(window) - given - finished_days(spark, store, EXTRACTED))
    if new:
        extracted = extract_listings(tables, pages=tables.guide_pages.where(F.col("snapshot_date").isin(new)))
        overwrite_days(extracted.withColumn("loaded_at", F.lit(logged_at).cast("timestamp_ntz")),
                       f"{store}/raw_listings", "snapshot_date", new, [F.col("seq")])
        mark_finished(spark, store, EXTRACTED, new)
    own = read_or_empty(spark, f"{store}/raw_listings", schemas.RAW_LISTINGS)
    return sorted(given | set(days_of(own.where(F.col("snapshot_date").isin(window)), "snapshot_date")))


def _store_snapshots(tables: TableSet, store: str, days: list[dt.date]) -> None:
    """Normalise the raw listings of those ``days`` whose snapshots are not stored yet."""
    spark = tables.spark
    new = sorted(set(days) - finished_days(spark, store, NORMALIZED))
    if not new:
        return
    own = read_or_empty(spark, f"{store}/raw_listings", schemas.RAW_LISTINGS)
    raw = tables.raw_listings.select(*RAW_COLUMNS).unionByName(own.select(*RAW_COLUMNS))
    write_snapshot_days(normalize_listings(tables, raw.where(F.col("snapshot_date").isin(new))),
                        f"{store}/snapshots", new)
    mark_finished(spark, store, NORMALIZED, new)
