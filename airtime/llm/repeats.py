"""Find every window of a fixed width that also starts in a document with a smaller id.

A corpus has about as many windows as characters, so sorting them all is out
of the question.  Instead each window names one *anchor* inside itself, chosen
by content alone: equal windows choose equal anchors.  Neighbouring windows
mostly share their anchor, and form a *block*.

1. Blocks are grouped by their anchor's name.  Most names occur once and are
   done.  Equal blocks settle all their windows at once: only those of the
   smallest ``doc_id`` are not covered.
2. Different blocks around one anchor may still share some windows, at the
   borders of repeated passages.  Only there are single windows compared.

Between the steps Spark deals the names out by hash; a task sorts its share
with numpy.  What travels is packed in columns, many entries to a row.  A task
sends one entry for text that its own documents repeat, so a passage found in
a third of all documents does not pile up where its name goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.documents import id_and_text, stored, text_chunks
from airtime.llm.rolling import StretchHashes, mix

PACKED = "bucket int, kind int, n int, data binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("n", pa.int32()), ("data", pa.binary())])
# Buckets for each task, so that tasks get even shares.
BUCKETS_PER_TASK = 4
# Text bytes handled at once; working arrays take about 60 times as much.
CHUNK_BYTES = 1_500_000

COVERED, OPEN = 0, 1
HASH48, BYTE = np.uint64((1 << 48) - 1), np.uint64(255)


@dataclass(frozen=True)
class Sequence:
    """The tokens of some documents, one after another."""

    codes: np.ndarray  # a 64-bit value for each token, equal for equal tokens
    lengths: np.ndarray  # tokens of each document


@dataclass(frozen=True)
class Rule:
    """How to read texts as tokens, and how windows choose anchors.

    ``anchors(sequence, width)`` gives for each position the anchor of the window
    that starts there: a number that tells neighbouring anchors apart, and the
    stretch of tokens, inside the window, that names it.  All of it may depend
    only on the tokens inside the window.
    """

    width: int
    tokens: Callable[[list[bytes]], Sequence]
    anchors: Callable[[Sequence, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def pack(columns: list[tuple[np.ndarray, int]]) -> bytes:
    """Integer columns as byte planes, each column in so many bytes a value.

    A negative width marks a column of slowly changing values, stored as
    differences; planes of zeros then all but vanish in the shuffle's compression.
    """
    planes = []
    for values, width in columns:
        values = values.astype(np.int64)
        if width < 0:
            values = np.diff(values, prepend=0)
        planes.append(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :abs(width)].T.tobytes())
    return b"".join(planes)


def unpack(data: bytes, n: int, widths: list[int]) -> list[np.ndarray]:
    columns, at = [], 0
    for width in widths:
        size = abs(width)
        planes = np.frombuffer(data, np.uint8, size * n, at).reshape(size, n)
        full = np.zeros((n, 8), np.uint8)
        full[:, :size] = planes.T
        values = full.view("<i8").ravel()
        if width < 0:
            # Differences wrap around at the column's width.
            values = np.cumsum(values) & ((1 << 8 * size) - 1 if size < 8 else -1)
        columns.append(values)
        at += size * n
    return columns


def deal(keys: np.ndarray, chosen: np.ndarray, buckets: int, kind: int, columns: list[np.ndarray],
         widths: list[int]) -> pa.RecordBatch:
    """Packed rows with the chosen entries, one for each bucket that their ``keys`` fall into."""
    bucket = (keys[chosen].astype(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    ends = [*cuts[1:].tolist(), len(order)] if len(cuts) else []
    columns = [(values[chosen][order], width) for values, width in zip(columns, widths, strict=False)]
    data = [pack([(values[a:b], width) for values, width in columns]) for a, b in zip(cuts.tolist(), ends, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][cuts], pa.int32()), pa.array(np.full(len(cuts), kind), pa.int32()),
         pa.array(np.array(ends, np.int64) - cuts, pa.int32()), pa.array(data, pa.binary())], schema=PACKED_ARROW)


def gathered(batches: Iterable[pa.RecordBatch], widths: list[int]) -> list[np.ndarray]:
    """All entries that reached this task, as columns."""
    parts = [unpack(data.as_py(), n.as_py(), widths)
             for batch in batches for n, data in zip(batch.column("n"), batch.column("data"), strict=True)]
    return [np.concatenate(column) for column in zip(*parts, strict=True)] or [np.zeros(0, np.int64) for _ in widths]


# doc_id, mark of the text, first window, number of windows, anchor name.
RANGES = [-8, 2, 4, 4, 6]
# The same, then block hash, hashes of the tokens to the left and to the right, where the anchor's stretch
# begins after the first window, and its length.
BLOCKS = [*RANGES, 6, 1, 1, 1, 1]
# doc_id, mark, window, anchor name, window hash.
WINDOWS = [-8, 2, -4, -6, 6]


def blocks_of(sequence: Sequence, rule: Rule) -> tuple[np.ndarray, list[np.ndarray]]:
    """The document of each block, and its columns from ``BLOCKS`` after the mark."""
    width, lengths = rule.width, sequence.lengths
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    if total < width:
        return np.zeros(0, np.int64), [np.zeros(0, np.int64)] * (len(BLOCKS) - 2)
    anchor, left, right = rule.anchors(sequence, width)
    document = np.repeat(np.arange(len(lengths)), lengths)[:len(anchor)]
    whole = np.arange(len(anchor)) + width <= ends[document]
    new = np.ones(len(anchor), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(document) != 0) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    # A block ends before the next one or before the first window that does not fit its document.
    breaks = np.flatnonzero(new | ~whole)
    after = np.append(breaks, len(anchor))[np.searchsorted(breaks, first, side="right")]
    hashes = StretchHashes(sequence.codes)
    document, left, right = document[first], left[first], right[first]
    begin, end = (ends - lengths)[document], ends[document]
    reach = side_reach(width, right - left)
    return document, [
        first - begin, after - first, hashes.of(left, right) & HASH48, hashes.of(first, after - 1 + width) & HASH48,
        hashes.of(np.maximum(left - reach, begin), right) & BYTE, hashes.of(left, np.minimum(right + reach, end)) & BYTE,
        left - first, right - left]


def side_reach(width: int, stretch: np.ndarray) -> np.ndarray:
    """A window around a stretch goes so far beyond it on one side at least."""
    return (width - stretch + 1) // 2


def smallest_owner(keys: list[np.ndarray], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by ``keys`` then ``owner``; the start of each group in it; each entry's smallest owner, in that order."""
    order = np.lexsort((owner, *reversed(keys)))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([np.diff(key[order]) != 0 for key in keys])
    starts = np.flatnonzero(new)
    return order, new, owner[order][starts][np.cumsum(new) - 1] if len(order) else owner


def spread_blocks(docs: DataFrame, rule: Rule, buckets: int, tasks: int) -> DataFrame:
    """Step 1a: the blocks of all documents, dealt out by anchor name."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                ids = chunk.column("doc_id").to_numpy()
                marks = chunk.column("mark").to_numpy()
                texts = [text.encode() for text in chunk.column("text").to_pylist()]
                document, columns = blocks_of(rule.tokens(texts), rule)
                owner, name, block = ids[document], columns[2], columns[3]
                order, _, least = smallest_owner([name, block], owner)
                settled = np.zeros(len(order), bool)
                settled[order] = owner[order] > least
                columns = [owner, marks[document], *columns]
                yield deal(owner, settled, tasks, COVERED, columns, RANGES)
                yield deal(name, ~settled, buckets, OPEN, columns, BLOCKS)

    return docs.mapInArrow(run, PACKED)


def block_verdicts(columns: list[np.ndarray], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Which blocks an earlier document covers, and which must be compared window by window."""
    # Names that occur once are most of all.
    order = np.argsort(columns[4])
    same = np.diff(columns[4][order]) == 0
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    columns = [c[order[again]] for c in columns]
    order, _, least = smallest_owner([columns[4], columns[5]], columns[0])
    columns = [c[order] for c in columns]
    covered = columns[0] > least
    yield deal(columns[0], covered, buckets, COVERED, columns, RANGES)

    # Two blocks share a window only if they agree for some way to the left of their anchor, or to the right.
    owner, mark, start, count, name, _, left, right, lead, stretch = (c[~covered] for c in columns)
    on_left, on_right = shared([name, left], owner), shared([name, right], owner)
    anchor, reach = start + lead, side_reach(width, stretch)
    low = np.where(on_left, start, np.maximum(start, anchor - reach + 1))
    high = np.where(on_right, start + count, np.minimum(start + count, anchor + stretch + reach - width))
    unsure = (on_left | on_right) & (low < high)
    yield deal(owner, unsure, buckets, OPEN, [owner, mark, low, high - low, name], RANGES)


def shared(keys: list[np.ndarray], owner: np.ndarray) -> np.ndarray:
    """Whether another document has an entry with the same keys."""
    order, new, least = smallest_owner(keys, owner)
    most = owner[order][np.append(np.flatnonzero(new)[1:], len(order)) - 1][np.cumsum(new) - 1] if len(order) else owner
    found = np.zeros(len(order), bool)
    found[order] = most > least
    return found


def compare_blocks(dealt: DataFrame, width: int, buckets: int) -> DataFrame:
    """Step 1b: compare blocks by name; ranges that were settled where they were found pass by."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            settled = batch.column("kind").to_numpy() == COVERED
            yield batch.filter(pa.array(settled))
            waiting.append(batch.filter(pa.array(~settled)))
        yield from block_verdicts(gathered(waiting, BLOCKS), width, buckets)

    return dealt.mapInArrow(run, PACKED)


def ranges_by_document(ranges: DataFrame, tasks: int) -> DataFrame:
    """One row for each document with ranges of windows: ``doc_id``, ``mark``, ``firsts``, ``counts``, ``names``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = gathered(batches, RANGES)
        order = np.lexsort((columns[2], columns[1], columns[0]))
        owner, mark, start, count, name = (c[order] for c in columns)
        new = (np.diff(owner, prepend=-1) != 0) | (np.diff(mark, prepend=-1) != 0)
        if len(new):
            new[0] = True
        heads = np.flatnonzero(new)
        for at in range(0, len(heads), 10_000):
            part = heads[at:at + 10_000]
            begin, end = part[0], heads[at + 10_000] if at + 10_000 < len(heads) else len(owner)
            offsets = pa.array(np.append(part - begin, end - begin), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[part]), pa.array(mark[part]),
                 *(pa.ListArray.from_arrays(offsets, pa.array(c[begin:end])) for c in (start, count, name))],
                ["doc_id", "mark", "firsts", "counts", "names"])

    return ranges.repartition(tasks, "bucket").mapInArrow(
        run, "doc_id long, mark long, firsts array<long>, counts array<long>, names array<long>")


def expand(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every number of the ranges ``first, first + 1, ...``."""
    return np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def spread_windows(docs: DataFrame, rule: Rule, buckets: int) -> DataFrame:
    """Step 2a: the windows still open, dealt out by the name of their anchor."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                sequence = rule.tokens([text.encode() for text in chunk.column("text").to_pylist()])
                firsts, counts, names = (chunk.column(c) for c in ("firsts", "counts", "names"))
                counts = counts.flatten().to_numpy()
                document = np.repeat(np.repeat(np.arange(chunk.num_rows), np.diff(firsts.offsets.to_numpy())), counts)
                window, name = expand(firsts.flatten().to_numpy(), counts), np.repeat(names.flatten().to_numpy(), counts)
                at = window + (np.cumsum(sequence.lengths) - sequence.lengths)[document]
                half = at + rule.width // 2
                hashes = StretchHashes(sequence.codes)
                # The pair of names of the window's halves.
                pair = mix(hashes.of(at, half) * np.uint64(3) + hashes.of(half, at + rule.width)) & HASH48
                ids, marks = chunk.column("doc_id").to_numpy(), chunk.column("mark").to_numpy()
                yield deal(name, np.ones(len(name), bool), buckets, OPEN,
                           [ids[document], marks[document], window, name, pair], WINDOWS)

    return docs.mapInArrow(run, PACKED)


def compare_windows(windows: DataFrame, buckets: int) -> DataFrame:
    """Step 2b: the open windows that an earlier document has too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, mark, start, name, pair = gathered(batches, WINDOWS)
        order, _, least = smallest_owner([name, pair], owner)
        covered = np.zeros(len(order), bool)
        covered[order] = owner[order] > least
        yield deal(owner, covered, buckets, COVERED, [owner, mark, start, np.ones_like(start), name * 0], RANGES)

    return windows.mapInArrow(run, PACKED)


def covered_windows(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id``, ``text`` and the windows of it that also start in a document with a smaller id.

    The windows come as ranges ``firsts`` and ``counts``, null where there are
    none.  Documents without an id take no part.  Rows that share an id are told
    apart by a 16-bit hash of their text, and never cover each other.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are few, so for them one bucket a task keeps the packed rows from being tiny.
    buckets = tasks * BUCKETS_PER_TASK
    marked = id_and_text(docs).withColumn("mark", F.pmod(F.xxhash64("text"), F.lit(1 << 16)))
    known = marked.where(F.col("doc_id").isNotNull())

    blocks = spread_blocks(known, rule, buckets, tasks).repartition(tasks, "bucket")
    ranges = stored(compare_blocks(blocks, rule.width, tasks), "block-ranges")
    unsure = known.join(ranges_by_document(ranges.where(F.col("kind") == OPEN), tasks), ["doc_id", "mark"])
    windows = spread_windows(unsure, rule, buckets).repartition(tasks, "bucket")
    found = stored(compare_windows(windows, tasks), "window-ranges")
    covered = ranges_by_document(ranges.where(F.col("kind") == COVERED).unionByName(found), tasks)
    return marked.join(covered.drop("names"), ["doc_id", "mark"], "left").drop("mark")


def removed_tokens(firsts: np.ndarray, counts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` tokens lie in the windows of the given ranges."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, firsts + counts - 1 + width, -1)
    return np.cumsum(change[:-1]) > 0
