"""Exact deduplication: a tree merge of digest runs.

Each partition starts with its own run of text digests.  In every round the
partitions that differ in one digit of their number trade runs, each taking
one share of the digest range, and merge what they get: equal digests become
one entry with the smallest ``doc_id`` and the number of rows.  After the last
round each digest is in one place.  A text copied a million times arrives
there as a few entries, because every level has merged it before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.documents import id_and_text, read_table, stored

# Runs trade in groups of FAN_OUT, over ROUNDS levels: FAN_OUT ** ROUNDS digest ranges in the end.
FAN_OUT = 32
ROUNDS = 2

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the SHA-256 of its text, each run of white space taken as one space.

    ``proof`` is a second, independent hash.  Merging compares both, so texts
    are joined only where two digests agree.
    """
    normal = F.regexp_replace("text", WHITE_SPACE, " ")
    return id_and_text(docs).select("doc_id", normal.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("proof"))


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest``, ``proof``, ``keep_id`` (smallest id) and ``group_size``."""
    place = F.pmod(F.xxhash64("digest"), F.lit(FAN_OUT ** ROUNDS))
    runs = digests.select(F.pmod(F.spark_partition_id(), F.lit(FAN_OUT ** ROUNDS)).cast("long").alias("slot"),
                          "digest", "proof", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"))
    for level in range(ROUNDS):
        digit = FAN_OUT ** level
        own = F.floor(F.col("slot") / digit) % FAN_OUT
        due = F.floor(place / digit) % FAN_OUT
        runs = (runs.withColumn("slot", F.col("slot") + (due - own) * digit)
                .groupBy("slot", "digest", "proof").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n")))
    return runs.select("digest", "proof", "keep_id", F.col("n").alias("group_size"))


def dedupe_exact(docs: DataFrame) -> DataFrame:
    """One row per document, dropped ones too, with the row that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Null texts count as empty and equal each other.  A null ``doc_id`` stays only
    where no copy has an id.  Rows that repeat both id and text count in
    ``group_size`` and share one verdict.
    """
    digests = stored(text_digests(docs), "digests")
    merged = stored(merge_runs(digests), "merged-digests")
    return digests.join(merged, ["digest", "proof"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of exact deduplication on every document."""
    return dedupe_exact(read_table(spark, root, "documents"))
