"""Writers for the job's own tables: day-partitioned Parquet that reruns can overwrite safely.

Tables are partitioned by a date column (``snapshot_date`` or ``run_date``).
A job that recomputes some days overwrites exactly those partitions; other
days are untouched, and rerunning the job writes the same content again.  A
day that recomputes to no rows is overwritten with an empty partition, so old
rows never survive a rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType
from pyspark.errors import AnalysisException
from pyspark.storagelevel import StorageLevel


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Only a missing path means so; a store that cannot be read must stop the job.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_days(df: DataFrame, path: str, day_column: str, days: Iterable[dt.date], sort_by: list) -> None:
    """Replace the partitions of ``days`` with the rows of ``df`` (which must only hold those days).

    Rows are dealt out by ranges of day and ``sort_by``, so a day's files read
    in name order are sorted, a large day is written by many tasks, and the
    number of files follows the size of the data.  The rows are persisted for
    the write, so finding the days and the ranges does not compute them again.
    """
    days = sorted(set(days))
    if not days:
        return
    order = [F.col(day_column), *sort_by]
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = set(days_of(df, day_column))
        (df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(day_column).parquet(path))
    finally:
        df.unpersist()
    for day in days:
        if day not in present:
            overwrite_day(df.limit(0), path, day_column, day)


def overwrite_day(df: DataFrame, path: str, day_column: str, day: dt.date) -> None:
    """Replace the partition of one day with ``df``, which may be empty and is written as it lies."""
    df.drop(day_column).write.mode("overwrite").parquet(f"{path}/{day_column}={day.isoformat()}")


def days_of(df: DataFrame, day_column: str) -> list[dt.date]:
    """The distinct days in ``df`` (a short list: one value per day)."""
    return [r[0] for r in df.select(day_column).distinct().collect() if r[0] is not None]


FINISHED = StructType([StructField("finished", BooleanType()), StructField("day", DateType())])


def finished_days(spark: SparkSession, store: str, stage: str) -> set[dt.date]:
    """The days a stage of a job has finished, by the ledger below ``store``."""
    return set(days_of(read_or_empty(spark, f"{store}/finished/{stage}", FINISHED), "day"))


def mark_finished(spark: SparkSession, store: str, stage: str, days: Iterable[dt.date]) -> None:
    """Enter days in the ledger.  Call this last, when all that a stage writes for them is stored."""
    entry = spark.range(0, 1, 1, 1).select(F.lit(True).alias("finished"))
    for day in days:
        overwrite_day(entry, f"{store}/finished/{stage}", "day", day)
