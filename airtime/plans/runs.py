"""Reconciliation runs kept in a store folder, one after another.

Each run date sees the broadcasts that earlier run dates attached.  What a run
leaves behind is stored under its date: ``broadcasts_added``, ``outcomes`` and,
where asked for, ``added_log`` and ``error_log``.  Its entry in the ledger of
finished runs comes last, so a stopped series goes on at the first run date
that was not finished.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans.changes import DEFAULT_RUN_DATE, backfill_changes
from airtime.plans.reconcile import (
    DEFAULT_LOGGED_AT, RUN_ORDER, added_messages, attached_before, classify, error_messages, match_events,
)
from airtime.session import checkpoint_root
from airtime.sources import schemas
from airtime.sources.store import finished_days, mark_finished, overwrite_day, read_or_empty
from airtime.sources.tables import TableSet

RUNS = "runs"

OUTCOMES = schemas.StructType([
    *schemas.SNAPSHOTS.fields, schemas.StructField("run_date", schemas.DateType()),
    *(schemas.StructField(name, schemas.StringType()) for name in ("change", "id_event", "outcome"))])


def unfinished(done: set[dt.date], run_dates: list[dt.date]) -> list[dt.date]:
    """The run dates still to compute, in order.

    All from the first unfinished one on: a later run that was finished
    earlier did not see the broadcasts of the runs before it.
    """
    run_dates = sorted(run_dates)
    missing = [day for day in run_dates if day not in done]
    return [day for day in run_dates if missing and day >= missing[0]]


def store_run(outcomes: DataFrame, store: str, run_date: dt.date, logged_at: dt.datetime | None = None) -> None:
    """Store one run: its outcomes, added pairs and (with ``logged_at``) audit rows, then its ledger entry.

    Storing a run again replaces only what that run stored before.
    """
    own = outcomes.where(F.col("run_date") == F.lit(run_date))
    tables = {"outcomes": own,
              "broadcasts_added": own.where(F.col("outcome") == "added").select("id_event", "channel", "run_date")}
    if logged_at is not None:
        tables |= {"added_log": added_messages(own, logged_at), "error_log": error_messages(own, logged_at)}
    with ThreadPoolExecutor(len(tables)) as pool:
        writes = [pool.submit(overwrite_day, rows, f"{store}/{name}", "run_date", run_date)
                  for name, rows in tables.items()]
        for write in writes:
            write.result()
    mark_finished(outcomes.sparkSession, store, RUNS, [run_date])


def reconcile_in_order(tables: TableSet, snapshots: DataFrame, store: str, run_dates: list[dt.date],
                       logged_at: dt.datetime | None = None, days_per_job: int = 7) -> None:
    """Compute and store the runs ``run_dates`` (ascending) over the snapshot history ``snapshots``.

    Several runs are computed in one job, where a pair is added at its first
    candidate row over run date and run order unless it was attached before.
    They are then stored one by one.
    """
    spark = tables.spark
    checkpoint_root(spark)
    for i in range(0, len(run_dates), days_per_job):
        chunk = run_dates[i:i + days_per_job]
        changes = backfill_changes(snapshots, first_run=chunk[0], last_run=chunk[-1], last_day=chunk[-1])
        matched = match_events(changes.where(F.col("run_date").isin(chunk)), tables.event_catalog)
        attached = attached_before(spark, tables.broadcasts, store, chunk[0])
        order = ["run_date", *RUN_ORDER]
        outcomes = classify(matched, attached, order).select(*schemas.OUTCOME_COLUMNS)
        # Rows of one run lie together and in order, so its files are few and sorted.
        outcomes = outcomes.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
        for run_date in chunk:
            store_run(outcomes, store, run_date, logged_at)


def run_reconcile(tables: TableSet, store: str, run_date: dt.date = DEFAULT_RUN_DATE,
                  logged_at: dt.datetime = DEFAULT_LOGGED_AT) -> DataFrame:
    """One run over the stored snapshot history: its pairs, audit rows and outcomes are stored, and the outcomes returned."""
    reconcile_in_order(tables, tables.snapshots, store, [run_date], logged_at)
    return stored_outcomes(tables.spark, store, [run_date])


def stored_messages(spark, store: str, log: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The audit rows of one run in ``added_log`` or ``error_log``."""
    rows = read_or_empty(spark, f"{store}/{log}", schemas.StructType([
        *schemas.AUDIT_LOG.fields, schemas.StructField("run_date", schemas.DateType())]))
    return rows.where(F.col("run_date") == F.lit(run_date)).select(*schemas.AUDIT_LOG.names)


def stored_outcomes(spark, store: str, run_dates: list[dt.date]) -> DataFrame:
    """The stored outcome rows of the given runs."""
    rows = read_or_empty(spark, f"{store}/outcomes", OUTCOMES)
    return rows.where(F.col("run_date").isin(run_dates)).select(*schemas.OUTCOME_COLUMNS)


def finished_runs(spark, store: str) -> set[dt.date]:
    """Run dates whose results are all stored; one without outcomes counts too."""
    return finished_days(spark, store, RUNS)
