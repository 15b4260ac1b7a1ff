"""How text filters interact: what each removes, hides or spares in every order they could run in.

A document fails some of five filters whatever their order, so documents with
the same failures behave alike.  They are first counted by that failure mask;
then each count is folded along all 120 orders at once, and the results are
added up element by element.  No order reads the corpus again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airtime.llm.documents import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> Column:
    """One bit for each filter that a text fails by itself.

    A: too few words.  B: too few of them distinct.  C: too many capital
    letters.  D: markup characters.  An empty text fails only A.
    """
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words, n_chars = F.size(words), F.length(text)
    fails = [
        n_words < FEWEST_WORDS,
        F.size(F.array_distinct(words)) * F.lit(100) < n_words * F.lit(LEAST_DISTINCT_PERCENT),
        (n_chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long") * 100
        > n_chars.cast("long") * MOST_CAPITALS_PERCENT,
        text.rlike(MARKUP),
    ]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents for each ``part``, failure ``mask``, ``good`` and ``toxic``: one row a combination that occurs.

    Filter E fails where a smaller ``doc_id`` has the same text.  Equal texts
    are counted before they meet, so a text copied a million times stays a few
    rows.
    """
    part = F.coalesce(docs["lang"], F.lit("")).alias("part")
    facts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), part,
                        F.coalesce(docs["text"], F.lit("")).alias("text"))
    facts = facts.select("doc_id", "part", text_failures(F.col("text")).alias("mask"),
                         F.unhex(F.sha2("text", 256)).alias("digest"))
    rated = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(labels["quality"] == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(labels["toxic"] == 1, F.lit(False))).alias("toxic"))
    marks = ["part", "mask", "good", "toxic"]
    rows = (facts.join(rated, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("doc_id", "digest", *marks).agg(F.count("*").alias("n")))
    groups = rows.groupBy("digest", *marks).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n")).otherwise(0)).alias("n_named"),
        F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"))
    # At most one row for each part and pair of labels shares a digest here.
    earliest = F.min("first").over(Window.partitionBy("digest"))
    repeats = F.col("n_named") - F.when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0)
    split = (groups.withColumn("earliest", earliest).withColumn("repeats", repeats)
             .select("part", "good", "toxic", F.inline(F.array(
                 F.struct(F.col("mask"), (F.col("n") - F.col("repeats")).alias("n")),
                 F.struct(F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask"), F.col("repeats").alias("n"))))))
    return split.where("n > 0").groupBy(*marks).agg(F.sum("n").alias("n"))


def fold_orders() -> Column:
    """What happens to ``n`` documents of one cell at every step of every order: an array of 600 structs."""
    mask, n = F.col("mask"), F.col("n")

    def weigh(seen: Column, own: Column) -> Column:
        fails, earlier = mask.bitwiseAND(own) != 0, mask.bitwiseAND(seen) != 0
        removed = fails & ~earlier
        cases = [~fails & ~earlier, removed, fails & earlier, mask == own, removed & F.col("good"),
                 removed & F.col("toxic")]
        return F.struct(*(F.when(case, n).otherwise(F.lit(0).cast("long")).alias(name)
                          for name, case in zip(COUNTS, cases, strict=True)))

    nothing = F.array().cast("array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>")
    orders = F.array(*(F.array(*(F.lit(1 << FILTERS.index(name)) for name in order)) for order in ORDERS))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(
        order, F.struct(F.lit(0).alias("seen"), nothing.alias("steps")),
        lambda state, own: F.struct(state["seen"].bitwiseOR(own).alias("seen"),
                                    F.concat(state["steps"], F.array(weigh(state["seen"], own))).alias("steps")),
        lambda state: state["steps"])))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for each ``part`` (language), ``filter_order`` and ``step``, zeros included.

    ``kept``: left after the step.  ``removed``: gone at it.  ``redundant``: fail
    its filter but went earlier.  ``unique_fails``: fail no other filter.
    ``good_lost`` and ``toxic_lost``: removed here with that label.  ``shapley``:
    what the step's filter removes, summed over all orders.

    A null text counts as empty, a null language as the part ``""``.  Rows
    without a ``doc_id`` are no one's copy and have no labels; rows that share
    the smallest id of a text all count as its first.  No documents, no rows.
    """
    cells = failure_counts(docs, labels)
    steps = (cells.select("part", F.posexplode(fold_orders()).alias("at", "step"))
             .groupBy("part", "at").agg(*(F.sum(f"step.{name}").alias(name) for name in COUNTS)))
    names = F.array(*map(F.lit, ORDERS))
    named = steps.select(
        "part", F.get(names, F.floor(F.col("at") / 5).cast("int")).alias("filter_order"),
        (F.col("at") % 5 + 1).cast("int").alias("step"), *COUNTS)
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", own)))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the five filters over all documents."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
