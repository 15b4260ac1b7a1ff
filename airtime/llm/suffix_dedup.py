"""Suffix-array deduplication: cut repeated strings of 50 bytes and more from later documents.

Positions are ranked by ever longer prefixes of their suffixes.  Names of 1, 2,
4, 8 and 16 bytes come from pairs of names half as long, side by side.  Spark
then sorts positions by their 16-byte name; those that stand alone drop out.
The rest are ranked again at 50 bytes, past the threshold, by the pair of names
25 bytes apart.  Of the positions in between, sorting needs only one in about
eighteen: every 50-byte string holds one that is chosen by its content.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtime.llm.documents import map_chunks, read_table
from airtime.llm.repeats import Rule, Sequence, covered_windows, removed_tokens
from airtime.llm.rolling import mix

# Shortest repeated string that is cut, in bytes.
WIDTH = 50
DOUBLINGS = 4

BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_tokens(texts: list[bytes]) -> Sequence:
    return Sequence(BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(t) for t in texts], np.int64))


def prefix_names(codes: np.ndarray, doublings: int) -> np.ndarray:
    """Names of the ``2 ** doublings`` tokens from each position on: prefix doubling."""
    names = codes
    for k in range(doublings):
        names = mix(names[:-(1 << k)] * np.uint64(3) + names[1 << k:])
    return names


def smallest_name(sequence: Sequence, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's anchor: where the smallest 16-byte name inside it stands first."""
    names = prefix_names(sequence.codes, DOUBLINGS)
    places = np.uint64((1 << 28) - 1)
    least = (names & ~places) | np.arange(len(names), dtype=np.uint64)
    span, reach = width - (1 << DOUBLINGS) + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & places).astype(np.int64)
    return anchor, anchor, anchor + (1 << DOUBLINGS)


def dedupe_substrings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut each byte covered by a ``width``-byte string that also starts in a document with a smaller id.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept`` (the remaining bytes, joined) and ``kept_sha256``.  Overlaps count,
    and strings are judged on the input.  Null texts count as empty; a document
    without an id keeps everything.
    """

    def cut(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, firsts, counts in zip(*(chunk.column(c) for c in ("text", "firsts", "counts")), strict=True):
            data = text.as_py().encode()
            if not firsts.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            gone = removed_tokens(firsts.values.to_numpy(), counts.values.to_numpy(), width, len(data))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans),
             pa.array(kept, pa.binary()), pa.array(digests)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = covered_windows(docs, Rule(width, byte_tokens, smallest_name))
    return map_chunks(found, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                  "kept binary, kept_sha256 string")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What substring deduplication removes from each document."""
    return dedupe_substrings(read_table(spark, root, "documents")).drop("kept")
