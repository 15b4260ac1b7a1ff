"""Benchmark decontamination: find documents that contain a benchmark item, or nearly so.

Every stretch of a document that could match an item of ``m`` words is taken as a
window of ``m`` words and gets a SimHash fingerprint.  Fingerprints are cut in
one block more than the bits that may differ, so two within that radius agree
in a block and meet in an ordinary join.  The exact weighted similarity of
five-word shingles then decides.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.documents import read_table, stored
from airtime.llm.line_dedup import document_key
from airtime.session import broadcast_if_small

SHINGLE = 5
SIMILARITY = 0.8
# Fingerprint bits, and how many of them may differ.
BITS = 64
RADIUS = 15


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none for a shorter text."""
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) >= SHINGLE, F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))))).otherwise(
                F.array().cast("array<bigint>"))

    return once(words, hashes)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def fingerprint(words: Column) -> Column:
    """SimHash over words: each bit is the one that most words have in their hashes."""
    def bits(hashes: Column) -> Column:
        votes = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda b: F.aggregate(
            hashes, F.lit(0), lambda total, h: total + F.call_function("getbit", h, b).cast("int")))
        return F.transform(votes, lambda v: (v * 2 > F.size(hashes)).cast("string"))

    ones = once(F.transform(words, lambda w: F.xxhash64(w)), bits)
    return F.array_join(F.transform(ones, lambda x: F.when(x == "true", "1").otherwise("0")), "")


def blocks(bits: str) -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks, each with its number."""
    cuts = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.concat(F.lit(f"{i}:"), F.substring(bits, a + 1, b - a))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items of five words and more, with their words, size, shingles and fingerprint."""
    # Told apart by id and text, as ids may be missing or repeated.
    item = F.xxhash64(benchmark["item_id"], benchmark["text"]).alias("item")
    items = benchmark.select(item, benchmark["item_id"], words_of(benchmark["text"]).alias("words"))
    items = items.where(F.size("words") >= SHINGLE).dropDuplicates(["item"])
    return items.select("item", "item_id", F.size("words").alias("size"), shingles_of(F.col("words")).alias("shingles"),
                        fingerprint(F.col("words")).alias("bits"))


def window_starts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document, where windows of which size could match an item.

    A window as similar as asked shares all but a few of an item's shingles, so
    it has one of any few more than those.  The rarest within the benchmark are
    looked for; each hit lines the item up with the document.
    """
    seeds = items.select("item", "size", F.posexplode("shingles").alias("offset", "shingle"))
    common = seeds.groupBy("shingle").agg(F.countDistinct("item").alias("items"))
    # Of n shingles each, two texts at similarity s share 2 s n / (1 + s) at least.
    missing = (F.size("shingles") - F.ceil(F.size("shingles") * (2 * SIMILARITY / (1 + SIMILARITY)))).cast("int")
    chosen = (seeds.join(common, "shingle").groupBy("item", "size")
              .agg(F.sort_array(F.collect_list(F.struct("items", "shingle", "offset"))).alias("order"))
              .join(items.select("item", "size", (missing + 1).alias("needed")), ["item", "size"])
              .select("size", F.explode(F.slice("order", F.lit(1), F.col("needed"))).alias("seed"))
              .select("size", "seed.shingle", "seed.offset").distinct())
    chosen = stored(chosen, "benchmark-seeds")
    places = (docs.select(document_key(docs).alias("document"), shingles_of(words_of(F.col("text"))).alias("shingles"))
              .select("document", F.posexplode("shingles").alias("at", "shingle")))
    hits = places.join(broadcast_if_small(chosen, chosen.count()), "shingle")
    return hits.select("document", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents and the benchmark items they contain at a similarity of 0.8 or more.

    Columns: ``document`` (see ``document_key``), ``doc_id``, ``item_id``,
    ``similarity`` of the best window and its first word ``start``.  Similarity is
    the weight of common five-word shingles over that of all, each weighing as
    often as it occurs.  Texts of fewer than five words, and nulls, match nothing.
    """
    items = stored(benchmark_items(benchmark), "benchmark-items")
    starts = stored(window_starts(docs, items), "window-starts")
    by_document = starts.groupBy("document").agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    by_document = stored(by_document, "document-windows")
    words = docs.select(docs["doc_id"].cast("long").alias("doc_id"), document_key(docs).alias("document"), "text").join(
        broadcast_if_small(by_document, starts.count()), "document").dropDuplicates(["document"])
    cut = once(words_of(F.col("text")), lambda w: F.transform("windows", lambda x: F.struct(
        x["start"].alias("start"), x["size"].alias("size"), F.slice(w, x["start"] + 1, x["size"]).alias("words"))))
    windows = stored(words.select("doc_id", "document", F.explode(cut).alias("x")).select("doc_id", "document", "x.*"),
                     "windows")
    windows = stored(windows.select("doc_id", "document", "start", "size", shingles_of(F.col("words")).alias("shingles"),
                                    fingerprint(F.col("words")).alias("bits")), "fingerprints")

    near = (windows.select("document", "start", "size", "bits", F.explode(blocks("bits")).alias("block"))
            .join(items.select("item", "size", F.col("bits").alias("item_bits"),
                               F.explode(blocks("bits")).alias("block")), ["size", "block"])
            .where(differing(F.col("bits"), F.col("item_bits")) <= RADIUS)
            .select("document", "start", "size", "item").distinct())
    return verified(near, windows, items)


def differing(a: Column, b: Column) -> Column:
    """In how many places two bit strings differ."""
    halves = [(F.conv(F.substring(a, s, 32), 2, 10).cast("long"), F.conv(F.substring(b, s, 32), 2, 10).cast("long"))
              for s in (1, 33)]
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in halves), F.lit(0))


def verified(pairs: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """Exact weighted similarity of candidate pairs; the best window for each document and item."""
    def weights(rows: DataFrame, keys: list[str], weight: str) -> DataFrame:
        return (rows.select(*keys, F.explode("shingles").alias("shingle"))
                .groupBy(*keys, "shingle").agg(F.count("*").alias(weight)))

    place = ["document", "start", "size"]
    common = (pairs.join(weights(windows, place, "here"), place)
              .join(weights(items, ["item", "size"], "there"), ["item", "size", "shingle"])
              .groupBy(*place, "item").agg(F.sum(F.least("here", "there")).alias("common")))
    sized = (common.join(windows.select("doc_id", *place, F.size("shingles").alias("n")), place)
             .withColumn("similarity", F.col("common") / (F.col("n") + F.col("size") - SHINGLE + 1 - F.col("common"))))
    return (sized.where(F.col("similarity") >= SIMILARITY).groupBy("document", "doc_id", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .join(items.select("item", "item_id"), "item")
            .select("document", "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("document")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaks = stored(find_leaks(docs, benchmark).select("document").distinct(), "leaking-documents")
    rows = docs.select(F.struct("*").alias("row"), document_key(docs).alias("document"))
    return rows.join(broadcast_if_small(leaks, leaks.count()), "document", "left_anti").select("row.*")
