"""Readers for the job's input tables, each with an explicit schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.session import row_count
from airtime.sources import schemas


# Columns that identify a row well enough to spread a table evenly; hashing only
# these keeps every other column prunable by the queries that follow.
SPREAD_KEYS = {
    "guide_pages": ["page_id"],
    "raw_listings": ["snapshot_date", "seq"],
    "snapshots": ["snapshot_date", "seq", "domain"],
    "event_catalog": ["id_event"],
    "catalog_loads": ["id_event", "load_date"],
    "broadcasts": ["id_event", "channel"],
    "responses": ["lookup_key", "fetched_at"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class TableSet:
    """The input tables below one folder, read lazily with explicit schemas.

    Alias tables are dimensions: their row counts are taken once so joins can
    decide whether broadcasting them is safe.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def read_spread(self, name: str) -> DataFrame:
        """A fact table, spread over the cluster when its files give fewer splits than cores.

        Large inputs arrive as many files or row groups and scan in parallel as
        they are; a table stored as one block would otherwise be processed by
        a single task.  Filters and column pruning still reach the scan.
        """
        df = self.read(name)
        try:
            cores = self.spark.sparkContext.defaultParallelism
            splits = df.rdd.getNumPartitions()
        except Exception:
            # Sessions without RDD access (Spark Connect) plan the scan as it is.
            return df
        if splits < cores:
            df = df.repartition(cores, *[F.col(c) for c in SPREAD_KEYS[name]])
        return df

    @cached_property
    def guide_pages(self) -> DataFrame:
        return self.read_spread("guide_pages")

    @cached_property
    def raw_listings(self) -> DataFrame:
        return self.read_spread("raw_listings")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.read_spread("snapshots")

    @cached_property
    def channel_aliases(self) -> DataFrame:
        return self.read("channel_aliases")

    @cached_property
    def comp_aliases(self) -> DataFrame:
        return self.read("comp_aliases")

    @cached_property
    def team_aliases(self) -> DataFrame:
        return self.read("team_aliases")

    @cached_property
    def event_catalog(self) -> DataFrame:
        return self.read_spread("event_catalog")

    @cached_property
    def catalog_loads(self) -> DataFrame:
        return self.read_spread("catalog_loads")

    @cached_property
    def broadcasts(self) -> DataFrame:
        return self.read_spread("broadcasts")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read_spread("responses")

    def alias_rows(self, name: str) -> int:
        """Row count of an alias table, the size bound for broadcasting it."""
        return row_count(getattr(self, name), table_path(self.root, name))
