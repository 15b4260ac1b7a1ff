"""Reconciliation run day after day over the stored snapshot history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from airtime.plans.runs import finished_runs, reconcile_in_order, stored_outcomes, unfinished
from airtime.sources.tables import TableSet


def run_reconcile_days(tables: TableSet, store: str, first: dt.date, last: dt.date,
                       stop_after: int | None = None, days_per_job: int = 7) -> DataFrame:
    """Reconcile each run date from ``first`` to ``last`` in order; returns all stored outcome rows.

    ``stop_after`` ends the call after that many newly completed days (a
    planned stop); calling again resumes where it ended.
    """
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    pending = unfinished(finished_runs(tables.spark, store), days)[:stop_after]
    reconcile_in_order(tables, tables.snapshots, store, pending, days_per_job=days_per_job)
    return stored_outcomes(tables.spark, store, days)
