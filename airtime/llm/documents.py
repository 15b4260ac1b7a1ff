"""The documents table and small helpers that the corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.session import work_dir

# Text handled at once inside a task.  A longer document is handled alone.
CHUNK_CHARS = 1_500_000

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, read by Spark so that any store it knows will do."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone (whatever else the table carries); a null text counts as empty."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts lineage in a way that outlives lost executors: later steps read files
    that every machine sees, and nothing before them is computed again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    # What the table was made from is not needed again, so its shuffle files go at once.
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch that hold about ``most`` characters, or one longer document."""
    start, size = 0, 0
    for i, text in enumerate(batch.column(column)):
        length = text.as_buffer().size if text.is_valid else 0
        if i > start and size + length > most:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if batch.num_rows > start:
        yield batch.slice(start)


def map_chunks(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
               most: int = CHUNK_CHARS) -> DataFrame:
    """Apply ``work`` to Arrow batches of bounded text size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, most=most):
                out = work(chunk)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)
