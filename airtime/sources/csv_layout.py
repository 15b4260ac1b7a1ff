"""Reading and writing the CSV folder layout older deployments of the listings job keep.

Layout below a root folder: ``_config/channels.csv`` holds the channel
aliases; each other top-level folder is a sport domain with ``comps.csv`` and
``teams.csv`` (header ``STG,TSDB``: printed name, canonical name) and daily
snapshots at ``logs/scraped_<yyyy_MM_dd>_df.csv`` (header
``date,time,sport,channel,comp,ht,at``).  The domain comes from the folder
name and the snapshot day from the file name.  CSV text is read exactly: no
trimming, and an empty cell is null.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airtime.operators.ordering import listing_order
from airtime.session import work_dir
from airtime.sources.schemas import SNAPSHOT_COLUMNS, SNAPSHOTS
from airtime.sources.store import read_or_empty

CONFIG_FOLDER = "_config"
ALIAS_HEADER = StructType([StructField("STG", StringType()), StructField("TSDB", StringType())])
SNAPSHOT_HEADER = StructType([StructField(c, StringType()) for c in ("date", "time", "sport", "channel", "comp", "ht", "at")])
# A quote inside a quoted cell is doubled, and a backslash is an ordinary character.
_EXACT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "encoding": "UTF-8", "multiLine": "true"}


# Largest part file of an export, in rows.
ROWS_PER_FILE = 1_000_000


def _csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).options(**_EXACT).csv(path)


def _path_part(position: int) -> F.Column:
    """A folder name of the file path, counted from the end, with URL escapes decoded."""
    parts = F.split(F.col("_metadata.file_path"), "/")
    return F.url_decode(F.element_at(parts, position))


def read_aliases(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Alias rows of ``kind`` ``channel``, ``comp`` or ``team`` as (domain, source, target); channels have no domain."""
    root = root.rstrip("/")
    if kind == "channel":
        rows = _csv(spark, ALIAS_HEADER, f"{root}/{CONFIG_FOLDER}/channels.csv")
        return rows.select(F.col("STG").alias("source"), F.col("TSDB").alias("target"))
    name = {"comp": "comps.csv", "team": "teams.csv"}[kind]
    rows = _csv(spark, ALIAS_HEADER, f"{root}/*/{name}").select("*", "_metadata.file_path")
    rows = rows.select(_path_part(-2).alias("domain"), F.col("STG").alias("source"), F.col("TSDB").alias("target"))
    return rows.where(F.col("domain") != CONFIG_FOLDER)


def _snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all snapshot files with their ``domain`` and ``snapshot_date``; a file may be a folder of part files."""
    rows = _csv(spark, SNAPSHOT_HEADER, f"{root.rstrip('/')}/*/logs/scraped_*_df.csv").select("*", "_metadata.file_path")
    file = r"/([^/]+)/logs/scraped_([0-9]{4}_[0-9]{2}_[0-9]{2})_df\.csv"
    return rows.withColumns({"domain": F.url_decode(F.regexp_extract("file_path", file, 1)),
                             "snapshot_date": F.to_date(F.regexp_extract("file_path", file, 2), "yyyy_MM_dd")})


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshot files as snapshot rows.

    ``seq`` follows the order of rows in a file.  Files are read whole (each
    is far smaller than a split), so ids from ``monotonically_increasing_id``
    rise through each file.
    """
    return _snapshot_files(spark, root).select(
        "domain", "snapshot_date", F.monotonically_increasing_id().alias("seq"), F.to_date("date").alias("date"),
        "time", "sport", "channel", "comp", "ht", "at",
    ).select(*SNAPSHOT_COLUMNS)


def snapshot_file(domain: Column | str, day: Column | str) -> Column:
    """The path of a domain's snapshot file below the root."""
    return F.concat(domain, F.lit("/logs/scraped_"), F.date_format(day, "yyyy_MM_dd"), F.lit("_df.csv"))


def export_snapshots(snapshots: DataFrame, root: str, cells: DataFrame, writers: int = 8) -> DataFrame:
    """Write one CSV export for each of ``cells`` (``domain``, ``snapshot_date``) and count what it holds.

    A cell without listings gets a header alone; earlier exports of the cells
    are replaced.  An export is a folder of part files, sorted over the parts
    in name order.  Returns ``domain``, ``snapshot_date``, ``file`` and
    ``listings``, the rows read back from it.

    The rows are first laid out by cell, so each export reads its own rows
    alone.  The layout of this folder names files in a way that one partitioned
    write cannot, hence one small job for each cell, several at a time.
    """
    spark, group, order = snapshots.sparkSession, ["snapshot_date", "domain"], listing_order()
    layout = work_dir(spark, "snapshot-export")
    (snapshots.select(*SNAPSHOT_COLUMNS).repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
     .write.partitionBy(*group).parquet(layout))
    staged = read_or_empty(spark, layout, SNAPSHOTS)
    sizes = {(row.domain, row.snapshot_date): row["count"] for row in staged.groupBy("domain", "snapshot_date").count().collect()}
    # One entry for each domain and day: the number of files to write, not of listings.
    grid = cells.select("domain", "snapshot_date", snapshot_file("domain", "snapshot_date").alias("file")).distinct()

    def export(cell: Row) -> None:
        rows, size = staged.limit(0), sizes.get((cell.domain, cell.snapshot_date), 0)
        if size:
            own = (F.col("domain") == cell.domain) & (F.col("snapshot_date") == F.lit(cell.snapshot_date))
            rows, files = staged.where(own), 1 + size // ROWS_PER_FILE
            rows = rows.coalesce(1) if files == 1 else rows.repartitionByRange(files, *order)
            rows = rows.sortWithinPartitions(*order)
        out = rows.select(F.date_format("date", "yyyy-MM-dd").alias("date"), *SNAPSHOT_HEADER.names[1:])
        out.write.mode("overwrite").options(**_EXACT).csv(f"{root.rstrip('/')}/{cell.file}")

    with ThreadPoolExecutor(writers) as pool:
        for done in [pool.submit(export, cell) for cell in grid.collect()]:
            done.result()
    counts = _snapshot_files(spark, root).groupBy("domain", "snapshot_date").agg(F.count(F.lit(1)).alias("listings"))
    return grid.join(counts, ["domain", "snapshot_date"], "left").select(
        "domain", "snapshot_date", "file", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"))
