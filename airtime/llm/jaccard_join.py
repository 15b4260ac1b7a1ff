"""Near duplicates: all texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  All texts start together and are split by the
tokens they share: each path picks a place of a MinHash sketch, a random sample
of the text's shingles, and texts go where their sampled shingle leads, one
bucket for each.  Small buckets are compared by brute force, large ones are
split again.

Texts of a large bucket have something in common, such as a template or a
passage that many documents quote, and splitting on that would separate nothing.
So each text goes on along a place where it differs from what is usual in the
bucket, as a few texts drawn from it show.  Texts that are nearly all usual are
linked, which is what a large group of near copies needs.  From the third split on, paths fork more often than
similar texts part, so that two of them keep a path in common at any depth.

What meets on a path is only a candidate.  Candidates that hang together form
clusters, and inside a cluster every pair of texts is compared on its exact
shingles, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.documents import id_and_text, map_chunks, read_table, stored
from airtime.llm.line_dedup import document_key
from airtime.llm.recompression import word_tokens
from airtime.llm.rolling import StretchHashes, mix
from airtime.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9999
# Places of the sketch.
PLACES = 64
# How often a path goes on as two, from this split on.  Texts that agree in more than 1 / (1 + FORKS) of their places keep
# a path in common at any depth; more forks than that needs would only multiply the texts of deep buckets.
FORKS = 0.75
FORKS_FROM = 2
# Buckets up to this size are compared by brute force.
SMALL = 500
# About so many texts, drawn from a large bucket, show what is usual in it.
DRAWN = 16
# Texts that have the usual value in so many of their places are linked.
USUAL = 0.7
# Texts, and shingles, in one side of a tile of exact comparisons.
TILE = 400
TILE_SHINGLES = 1_000_000



def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and their numbers.

    A text of one to four words has one shingle, of all its words.
    """
    sequence = word_tokens(texts)
    lengths = sequence.lengths
    starts = np.cumsum(lengths) - lengths
    counts = np.where(lengths >= SHINGLE, lengths - SHINGLE + 1, np.minimum(lengths, 1))
    document = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(document)) - (np.cumsum(counts) - counts)[document] + starts[document]
    hashes = StretchHashes(sequence.codes).of(at, np.minimum(at + SHINGLE, (starts + lengths)[document]))
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes) != 0) | (np.diff(document) != 0)
    return hashes[new], np.bincount(document[new], minlength=len(texts))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``document``, ``text_id`` (equal for equal shingle sets) and ``sketch`` of every whole text."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, PLACES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sketch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets([text.encode() for text in chunk.column("text").to_pylist()])
        some = counts > 0
        heads = (np.cumsum(counts) - counts)[some]
        least = np.zeros((len(counts), PLACES), np.uint32)
        text_id = np.zeros(len(counts), np.uint64)
        if len(heads):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for place, factor in enumerate(factors):
                scrambled = short * factor
                scrambled ^= scrambled >> np.uint32(15)
                least[some, place] = np.minimum.reduceat(scrambled * factor, heads)
            text_id[some] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), heads))
        flat = pa.array(least.view(np.int32).ravel())
        offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * PLACES)
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), chunk.column("document"), pa.array(text_id.view(np.int64)),
             pa.array(counts), pa.ListArray.from_arrays(offsets, flat)],
            ["doc_id", "document", "text_id", "shingles", "sketch"])

    rows = id_and_text(docs)
    return map_chunks(rows.withColumn("document", document_key(rows)), sketch,
                      "doc_id long, document long, text_id long, shingles long, sketch array<int>")


def agreement() -> list[float]:
    """How likely the sketches of two texts at the threshold agree in 0, 1, 2, ... places."""
    return [math.comb(PLACES, k) * SIMILARITY**k * (1 - SIMILARITY) ** (PLACES - k) for k in range(PLACES + 1)]


def least_alike() -> float:
    """How alike the sketches of candidates are at least.  Half of the pairs that may be missed look less alike."""
    below = np.cumsum(agreement())
    return int(np.argmax(below > (1 - RECALL) / 2)) / PLACES


def paths_needed() -> int:
    """Paths to start with, so that the pairs missed, by their sketches or on their way, are below ``1 - RECALL``."""
    alike = np.arange(PLACES + 1) / PLACES
    parted = 1 - alike
    # The chance that two texts part on a path and all its forks, to the depth where it no longer changes.
    for _ in range(1000):
        parted = 1 - alike + alike * ((1 - FORKS) * parted + FORKS * parted**2)
    for _ in range(FORKS_FROM - 1):
        parted = 1 - alike + alike * parted
    parted[alike < least_alike()] = 1
    return next(n for n in range(1, PLACES + 1) if np.dot(agreement(), parted**n) <= 1 - RECALL)


def first_paths(texts: DataFrame) -> DataFrame:
    """``path`` and ``text_id``: every text on its first paths, one for each of the first places."""
    places = (F.lit(place) for place in range(paths_needed()))
    return texts.select("text_id", F.explode(F.array(*(F.xxhash64(place, F.get("sketch", place)) for place in places)))
                        .alias("path"))


def usual_values(sketches: str) -> Column:
    """The most frequent value of each place in an array of sketches."""

    def most_frequent(place: Column) -> Column:
        values = F.transform(sketches, lambda sketch: F.get(sketch, place))
        return F.array_max(F.transform(values, lambda value: F.struct(
            F.size(F.filter(values, lambda other: other == value)), value.alias("value")))).getField("value")

    return F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)), most_frequent)


def unusual_places(depth: int) -> Column:
    """Places where ``sketch`` differs from ``usual``, in an order that each path draws anew at each depth."""
    start, stride = (F.pmod(F.xxhash64("path", F.lit(depth), F.lit(i)), F.lit(PLACES)).cast("int") for i in range(2))
    # An odd stride meets each of the places once, as their number is a power of two.
    order = F.transform(F.sequence(F.lit(0), F.lit(PLACES - 1)),
                        lambda i: F.pmod(start + i * stride.bitwiseOR(F.lit(1)), F.lit(PLACES)))
    return F.filter(order, lambda place: F.get("sketch", place) != F.get("usual", place))


def next_paths(seen: DataFrame, depth: int) -> DataFrame:
    """Send the texts of large buckets on along the first of their ``steps``, and where the path forks the second too."""
    if depth < FORKS_FROM:
        return seen.select("text_id", F.xxhash64("path", F.get("steps", F.lit(0))).alias("path"))
    forks = F.pmod(F.xxhash64("path", F.lit(depth), F.lit(2)), F.lit(1000)) < int(FORKS * 1000)
    step = F.explode(F.slice("steps", F.lit(1), F.when(forks, 2).otherwise(1)))
    return seen.select("text_id", "path", step.alias("step")).select("text_id", F.xxhash64("path", "step").alias("path"))


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that hold together all texts (``text_id``, ``sketch``) which may be similar.

    Some names stand for buckets, not for texts.
    """
    links, buckets, depth = [], [], 0
    nodes = first_paths(texts)
    while True:
        sizes = stored(nodes.groupBy("path").agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("text_id")).alias("members"), F.min("text_id").alias("least"),
        ).where("size > 1"), "path-sizes")
        # Similar texts meet on many paths.  Of small buckets that hold the same texts, one is compared.
        once = sizes.where(F.col("size") <= SMALL).groupBy("size", "members").agg(F.min("path").alias("path"))
        buckets.append(nodes.join(once.select("path"), "path").select("path", "text_id"))
        large = sizes.where(F.col("size") > SMALL).drop("members")
        if large.isEmpty():
            break
        depth += 1
        crowded = nodes.join(large, "path")
        drawn = (F.pmod(F.xxhash64("text_id", "path"), "size") < DRAWN) | (F.col("text_id") == F.col("least"))
        usual = (crowded.where(drawn).join(texts, "text_id").groupBy("path").agg(F.collect_list("sketch").alias("drawn"))
                 .select("path", usual_values("drawn").alias("usual")))
        usual = stored(usual, "usual-values")
        seen = crowded.join(texts, "text_id").join(usual, "path").select(
            "path", "text_id", "sketch", unusual_places(depth).alias("places"))
        seen = stored(seen.select(
            "path", "text_id", (1 - F.size("places") / PLACES).alias("usual"),
            F.transform(F.slice("places", 1, 2), lambda place: F.xxhash64(place, F.get("sketch", place))).alias("steps"),
        ), "path-steps")
        # The bucket itself is the node that its usual texts are linked to.
        links.append(seen.where(F.col("usual") >= USUAL).select(F.col("path").alias("a"), F.col("text_id").alias("b")))
        nodes = next_paths(seen.where(F.size("steps") > 0), depth)
    links.append(compare_buckets(reduce(DataFrame.union, buckets).join(texts, "text_id")))
    # A text found on several paths ties their roots together.  Many texts tie the same ones, so a chain from the text
    # along its roots leaves about one link for each text.
    tied = reduce(DataFrame.union, links).groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("roots"))
    before = F.concat(F.array("b"), F.slice("roots", F.lit(1), F.size("roots") - 1))
    chain = F.zip_with(before, "roots", lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return tied.select(F.explode(chain).alias("link")).select("link.*").distinct()


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Neighbouring rows with one ``key``, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end == begin:
                continue
            if held and held[-1].column(key)[0].as_py() != keys[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component, from a symmetric matrix of links."""
    linked = linked | np.eye(len(linked), dtype=bool)
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root, len(root)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == root).all():
            return root
        root = least


def compare_buckets(nodes: DataFrame) -> DataFrame:
    """Brute force over the sketches of small buckets."""
    least = least_alike()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for bucket in groups(batches, "path"):
            ids = bucket.column("text_id").to_numpy()
            sketches = np.stack(bucket.column("sketch").to_numpy())
            same = (sketches[:, None, :] == sketches[None, :, :]).mean(axis=2)
            root = roots(same >= least)
            other = np.flatnonzero(root != np.arange(len(root)))
            a.append(ids[root[other]])
            b.append(ids[other])
            if len(a) >= 5000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return nodes.repartition("path").sortWithinPartitions("path").mapInArrow(run, "a long, b long")


def exact_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compare all texts of each cluster: ``text_id``, its number of ``links``, and one text ``root`` it hangs on to."""

    def measure(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts = shingle_sets([text.encode() for text in chunk.column("text").to_pylist()])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [chunk.column("text_id"), chunk.column("cluster"), chunk.column("sides"),
             pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
            ["text_id", "cluster", "sides", "shingles"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            ids, side = tile.column("text_id").to_numpy(), tile.column("side").to_numpy()
            linked = similar(tile.column("shingles").combine_chunks())
            if side.min() != side.max():
                linked &= side[:, None] != side[None, :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(linked.sum(axis=1).astype(np.int64)), pa.array(ids[roots(linked)])],
                ["text_id", "links", "root"])

    rows = id_and_text(docs)
    chosen = rows.withColumn("document", document_key(rows)).join(members, "document").dropDuplicates(["document"])
    sets = map_chunks(chosen, measure, "text_id long, cluster long, sides long, shingles array<long>")
    # A cluster of n sides has a tile for each two sides, and one for each side itself.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))
    tiles = (sets.withColumn("side", F.pmod(F.xxhash64("text_id"), "sides")).withColumn("other", other)
             .select(F.xxhash64("cluster", F.least("side", "other"), F.greatest("side", "other")).alias("tile"),
                     "side", "text_id", "shingles"))
    found = tiles.repartition("tile").sortWithinPartitions("tile", "text_id").mapInArrow(
        compare, "text_id long, links long, root long")
    return found


def similar(sets: pa.ListArray) -> np.ndarray:
    """Which of some sets of shingles have a Jaccard similarity of ``SIMILARITY`` or more."""
    sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, token, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # Only shingles found twice count for what is common; whole blocks of them at a time bound the memory.
    rank = np.cumsum(times > 1) - 1
    shared = times[token] > 1
    owner, token = owner[shared], rank[token[shared]]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    width = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        part = slice(*np.searchsorted(token, [low, low + width]))
        table = np.zeros((len(sizes), width), np.float32)
        table[owner[part], token[part] - low] = 1
        common += table @ table.T
    linked = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document with its group of near duplicates.

    Columns: ``doc_id``; ``class_id``, the smallest ``doc_id`` of its group;
    ``n_links``, how many different texts are similar to its own; ``n_copies``,
    how many documents have the same shingles; ``document``, which tells apart
    rows that share an id; ``component``, which tells apart groups even where ids
    are missing or repeated.  Groups hang together by links.  Null and empty
    texts are copies of one another.
    """
    sketches = stored(sketch_documents(docs), "sketches")
    texts = stored(sketches.groupBy("text_id").agg(
        F.count("*").alias("n_copies"), F.min("doc_id").alias("least"),
        F.min(F.struct("document", "sketch", "shingles")).alias("one")), "texts")
    links = candidate_links(texts.where("one.shingles > 0").select("text_id", "one.sketch"))
    clusters = connected_components(links, []).select(F.col("name").alias("text_id"), F.col("component").alias("cluster"))
    members = clusters.join(texts.select("text_id", "one.document", "one.shingles"), "text_id")
    sides = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / TILE, F.sum("shingles") / TILE_SHINGLES)).alias("sides"))
    exact = stored(exact_links(docs, members.drop("shingles").join(sides, "cluster")), "exact-links")
    hold = exact.where(F.col("root") != F.col("text_id")).select(F.col("root").alias("a"), F.col("text_id").alias("b"))
    groups_ = connected_components(hold, []).select(F.col("name").alias("text_id"), "component")
    counts = exact.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    classed = (texts.select("text_id", "n_copies", "least").join(counts, "text_id", "left").join(groups_, "text_id", "left")
               .withColumn("component", F.coalesce("component", "text_id")))
    first = classed.groupBy("component").agg(F.min("least").alias("class_id"))
    classed = stored(classed.join(first, "component").select(
        "text_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", "component"), "text-classes")
    return sketches.select("doc_id", "document", "text_id").join(classed, "text_id").select(
        "doc_id", "class_id", "n_links", "n_copies", "document", "component")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents")).drop("document", "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    A row without an id stays only where its whole group has none.  Of rows equal
    in id and text, one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "document")
    first = near_duplicates(docs).groupBy("component").agg(F.min(order).alias("first"))
    chosen = stored(first.select("first.document"), "kept-documents")
    rows = docs.select(F.struct("*").alias("row"), document_key(docs).alias("document"))
    return rows.join(chosen, "document", "left_semi").dropDuplicates(["document"]).select("row.*")
