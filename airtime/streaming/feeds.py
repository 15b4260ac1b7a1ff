"""Structured Streaming feeds that keep day-partitioned results current as input files arrive.

Every feed has the same shape: a file-source stream of input rows, and a
``foreachBatch`` step that

1. stores the micro-batch's rows by day and batch id (a replayed batch
   overwrites its own folders, so nothing is counted twice);
2. finds the snapshot days the batch touches (a short list);
3. recomputes those days from all stored input of those days and overwrites
   exactly their partitions of the result.

Because a day's result depends only on that day's input (and, for change
sets, on the two days before), the final result equals the batch job however
the input was split into micro-batches, including rows that arrive days
late.  The stream's checkpoint folder records which batches are done, so a
restarted feed resumes without losing or repeating a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.html import guide_items
from airtime.plans.changes import HISTORY_DAYS, backfill_changes
from airtime.plans.normalize import normalize_listings
from airtime.plans.pages import extract_listings, pending_candidates
from airtime.plans.store import snapshot_order, write_snapshot_days
from airtime.sources import schemas
from airtime.sources.store import days_of, overwrite_days, read_or_empty
from airtime.sources.tables import TableSet

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``source`` as a stream, oldest first.

    Without ``max_files_per_trigger`` all that has arrived makes one batch.  A
    large load arrives as many files, and a limit then has its days recomputed
    once for every few of them.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(source)


def _store_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Keep a micro-batch's rows by day and batch id; a replayed batch overwrites its own folders."""
    batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", BATCH_COLUMN).parquet(path)


def _stored(spark: SparkSession, path: str, schema, days: list[dt.date] | None = None) -> DataFrame:
    """Stored rows, read only from the partitions of ``days`` when given."""
    rows = read_or_empty(spark, path, schema)
    if days is not None:
        rows = rows.where(F.col("snapshot_date").isin(days))
    return rows.select(*[f.name for f in schema.fields])


def _note_days(spark: SparkSession, path: str, days: list[dt.date], batch_id: int) -> None:
    """Record the days a batch touched (a few rows), so bounds never need a scan of the stored input."""
    spark.createDataFrame([(d, batch_id) for d in days], f"snapshot_date date, {BATCH_COLUMN} long").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


def _run(stream: DataFrame, on_batch, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


class SnapshotFeed:
    """Raw listing batches to a current snapshot store (and, optionally, change sets).

    ``state`` is the feed's folder: ``raw`` (arrived rows by batch),
    ``snapshots`` (by snapshot_date), ``changes`` (by run_date) and
    ``checkpoint`` (stream progress).
    """

    def __init__(self, tables: TableSet, state: str, with_changes: bool = False):
        self.tables = tables
        self.state = state.rstrip("/")
        self.with_changes = with_changes

    def raw(self, days: list[dt.date] | None = None) -> DataFrame:
        return _stored(self.tables.spark, f"{self.state}/raw", schemas.RAW_LISTINGS, days)

    def snapshots(self) -> DataFrame:
        return _stored(self.tables.spark, f"{self.state}/snapshots", schemas.SNAPSHOTS)

    def changes(self) -> DataFrame:
        return _stored(self.tables.spark, f"{self.state}/changes", CHANGES)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = days_of(batch, "snapshot_date")
        _store_batch(batch, f"{self.state}/raw", batch_id)
        if not days:
            return
        before = self._bounds(batch_id)
        _note_days(self.tables.spark, f"{self.state}/days", days, batch_id)
        raw = self.raw(days)
        write_snapshot_days(normalize_listings(self.tables, raw), f"{self.state}/snapshots", days)
        if self.with_changes:
            self._update_changes(days, before)

    def _bounds(self, before_batch: int | None = None) -> tuple[dt.date | None, dt.date | None]:
        """First and last snapshot day the feed has seen (from the small table of noted days).

        With ``before_batch``, only earlier batches count: a batch that is run
        again after a stop finds its own days noted, but has yet to write what follows from them.
        """
        seen = read_or_empty(self.tables.spark, f"{self.state}/days", DAYS)
        if before_batch is not None:
            seen = seen.where(F.col(BATCH_COLUMN) < before_batch)
        row = seen.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        return row[0], row[1]

    def _update_changes(self, days: list[dt.date], before: tuple[dt.date | None, dt.date | None]) -> None:
        """Recompute the change sets of the touched days, the two days after each, and new days in range.

        Run dates cover the days from the first to the last seen; when a batch
        widens that range, run dates that just entered it are computed too,
        even if no rows arrived for them.
        """
        first, last = self._bounds()
        run_dates = {d + dt.timedelta(days=k) for d in days for k in range(HISTORY_DAYS)}
        old_first, old_last = before
        span = (last - first).days + 1
        for day in (first + dt.timedelta(days=k) for k in range(span)):
            if old_first is None or day < old_first or day > old_last:
                run_dates.add(day)
        run_dates = sorted(d for d in run_dates if first <= d <= last)
        if not run_dates:
            return
        history = self.history().where(F.col("snapshot_date").between(
            F.lit(run_dates[0] - dt.timedelta(days=HISTORY_DAYS - 1)), F.lit(run_dates[-1])))
        changes = backfill_changes(history, first_run=run_dates[0], last_run=run_dates[-1], last_day=run_dates[-1])
        changes = changes.where(F.col("run_date").isin(run_dates))
        overwrite_days(changes, f"{self.state}/changes", "run_date", run_dates, snapshot_order())

    def history(self) -> DataFrame:
        """Stored snapshot history plus everything the feed has normalised."""
        return self.tables.snapshots.select(*schemas.SNAPSHOT_COLUMNS).unionByName(self.snapshots())

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.tables.spark, source, schemas.RAW_LISTINGS, max_files_per_trigger)
        _run(stream, self.on_batch, f"{self.state}/checkpoint")


class ExtractionFeed:
    """Guide page batches to current raw listings, for days the initial raw listings lack.

    A later copy of a page replaces the earlier one's rows: the listings of every
    touched day are put together again from all copies stored so far.  Each
    copy is parsed once, when it arrives, and its items are kept.
    """

    def __init__(self, tables: TableSet, state: str):
        self.tables = tables
        self.state = state.rstrip("/")

    def pages(self, days: list[dt.date] | None = None) -> DataFrame:
        return _stored(self.tables.spark, f"{self.state}/pages", schemas.GUIDE_PAGES, days)

    def listings(self) -> DataFrame:
        return _stored(self.tables.spark, f"{self.state}/raw", schemas.EXTRACTED_LISTINGS)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = days_of(batch, "snapshot_date")
        _store_batch(batch, f"{self.state}/pages", batch_id)
        if not days:
            return
        arrived = read_or_empty(self.tables.spark, f"{self.state}/pages", PAGES_BY_BATCH)
        arrived = arrived.where(F.col("snapshot_date").isin(days) & (F.col(BATCH_COLUMN) == batch_id))
        _store_batch(guide_items(pending_candidates(self.tables, pages=arrived)), f"{self.state}/items", batch_id)
        items = _stored(self.tables.spark, f"{self.state}/items", schemas.GUIDE_ITEMS, days)
        listings = extract_listings(self.tables, pages=self.pages(days), items=items)
        done = set(days_of(self.tables.raw_listings.where(F.col("snapshot_date").isin(days)), "snapshot_date"))
        overwrite_days(listings, f"{self.state}/raw", "snapshot_date", [d for d in days if d not in done],
                       [F.col("seq")])

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.tables.spark, source, schemas.GUIDE_PAGES, max_files_per_trigger)
        _run(stream, self.on_batch, f"{self.state}/checkpoint")


PAGES_BY_BATCH = schemas.StructType(schemas.GUIDE_PAGES.fields + [schemas.StructField(BATCH_COLUMN, schemas.LongType())])

DAYS = schemas.StructType([schemas.StructField("snapshot_date", schemas.DateType()),
                           schemas.StructField(BATCH_COLUMN, schemas.LongType())])

CHANGES = schemas.StructType(schemas.SNAPSHOTS.fields + [
    schemas.StructField("run_date", schemas.DateType()), schemas.StructField("change", schemas.StringType())])
