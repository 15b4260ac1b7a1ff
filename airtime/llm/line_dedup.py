"""Line deduplication: delete lines and runs of lines that stood earlier in the corpus.

Lines become ids, and each document a sequence of them.  Positions are ranked
by the lines that follow, over one line first, then over runs one line longer in
every round: a run's name is made of the shorter run's name and the next line's.
Positions with one name are an interval of the suffix array whose suffixes
share at least that many lines.  Positions alone in their interval drop out, so
later rounds see repeated text only.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.documents import read_table, stored

# A repeated run goes from this many characters on in all its lines together: enough for "Cookie settings" or
# "All rights reserved.", not for a word or two.  From this many lines on it goes however short they are.
MIN_CHARS = 15
MIN_LINES = 3


def document_key(docs: DataFrame) -> F.Column:
    """Tells documents apart even where ids are missing or repeated.

    Rows equal in id and text are one; a null text counts as empty.
    """
    return F.xxhash64(docs["doc_id"].cast("long"), F.coalesce(docs["text"], F.lit("")))


def line_positions(docs: DataFrame) -> DataFrame:
    """Each line that is not blank, as a run of one: its document, place ``at`` among such lines, line numbers,
    name and length."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("words")))
    filled = F.filter(numbered, lambda x: F.trim(x["words"]) != "")
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), document_key(docs).alias("document"), "text")
            .select("doc_id", "document", F.posexplode(filled).alias("at", "x"))
            .select("doc_id", "document", "at", F.array("x.line").alias("lines"), F.xxhash64("x.words").alias("name"),
                    F.length(F.trim("x.words")).alias("chars")))


def repeated(positions: DataFrame) -> DataFrame:
    """Positions whose name occurs elsewhere too; ``later`` is false for the first of each name.

    The count combines before the shuffle, so a line found everywhere is one
    row for each task.
    """
    place = F.struct("doc_id", "document", "at")
    intervals = positions.groupBy("name").agg(F.min(place).alias("origin"), F.max(place).alias("end"))
    intervals = intervals.where(F.col("origin") != F.col("end"))
    return (positions.join(intervals, "name")
            .withColumn("later", ~place.eqNullSafe(F.col("origin"))).drop("origin", "end"))


def later_copies(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``document`` and ``line`` of every line to delete."""
    first = stored(repeated(stored(line_positions(docs), "lines")).dropDuplicates(["document", "at"]), "repeated-lines")
    runs, length, doomed = first, 1, []
    while length < min_lines:
        doomed.append(runs.where(F.col("later") & (F.col("chars") >= MIN_CHARS)))
        follower = first.select("document", (F.col("at") - length).alias("at"), F.col("lines").alias("more_lines"),
                                F.col("name").alias("next"), F.col("chars").alias("more_chars"))
        longer = runs.join(follower, ["document", "at"]).select(
            "doc_id", "document", "at", F.concat("lines", "more_lines").alias("lines"),
            F.xxhash64("name", "next").alias("name"), (F.col("chars") + F.col("more_chars")).alias("chars"))
        runs, length = stored(repeated(longer), "repeated-runs"), length + 1
    doomed.append(runs.where("later"))
    return reduce(DataFrame.union, (x.select("document", F.explode("lines").alias("line")) for x in doomed)).distinct()


def dedupe_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, and with their number in ``removed_lines``.

    Deleted are later copies of runs, of one line or more, that have at least
    ``MIN_CHARS`` characters or ``min_lines`` lines.  Earlier means a smaller
    ``doc_id``, or further up in the same document.  Blank lines stay, and do not
    break a run.  Null texts stay null; rows equal in id and text are treated
    as one document; other columns pass through.
    """
    docs = docs.drop("removed_lines")
    lines = F.sort_array(F.collect_set("line"))
    removed = later_copies(docs, min_lines).groupBy("document").agg(lines.alias("lines"))
    # One flag for each line up to the last that goes: gaps of false, each closed by a true.
    before = F.concat(F.array(F.lit(-1)), F.col("lines"))
    flags = F.flatten(F.zip_with("lines", F.slice(before, 1, F.size("lines")), lambda line, last: F.concat(
        F.array_repeat(F.lit(False), line - last - 1), F.array(F.lit(True)))))
    removed = stored(removed.select("document", flags.alias("gone"), F.size("lines").alias("removed_lines")), "line-flags")

    rows = docs.select(F.struct("*").alias("row"), document_key(docs).alias("document"))
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False)))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.join(removed, "document", "left").select(
        *(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns),
        F.coalesce("removed_lines", F.lit(0)).cast("long").alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its repeated lines deleted."""
    return dedupe_lines(read_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")
