"""Token files for training: one long array of ids, with compact document boundaries.

A token file is a Parquet dataset whose rows are blocks.  A block holds the
concatenated ids of neighbouring documents as plain little-endian integers (16
bits where the vocabulary allows) and the ends of its documents in Elias-Fano
code, about a byte per document where a table of offsets takes eight.  Blocks
stand in ascending ``doc_id`` order, so a trainer reads straight through them
or finds one document by select.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.bpe import CHUNK_BYTES, load_vocabulary, piece_encoder, token_bytes
from airtime.llm.documents import id_and_text, read_table, text_chunks
from airtime.llm.elias_fano import EliasFano
from airtime.session import work_dir

SCHEMA = ("shard int, block int, shard_start long, doc_ids array<long>, id_bytes int, ids binary, "
          "n_docs int, low_bits int, low binary, high binary, samples binary")
END_OF_DOCUMENT = 0


def write_token_file(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids, each document closed by id 0.

    Null and empty texts hold the end id alone.  Rows without a ``doc_id`` come
    first; rows that share one stand next to each other.
    """
    width = 2 if max(token_bytes(vocabulary)) < 1 << 16 else 4

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start, number = piece_encoder(vocabulary), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                lists = encoder.encode(chunk.column("text"))
                ends = lists.offsets.to_numpy()[1:].astype(np.int64)
                ids = np.insert(lists.values.to_numpy(), ends, END_OF_DOCUMENT)
                bounds = EliasFano.encode(ends + np.arange(1, len(ends) + 1))
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": number, "shard_start": start, "doc_ids": chunk.column("doc_id"),
                    "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes(), "n_docs": bounds.count,
                    "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "samples": bounds.samples,
                }], schema=BLOCK)
                start, number = start + len(ids), number + 1

    ordered = docs.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, SCHEMA).write.parquet(path)


BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("id_bytes", pa.int32()), ("ids", pa.binary()), ("n_docs", pa.int32()), ("low_bits", pa.int32()),
    ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()),
])


def block_bounds(block: dict) -> EliasFano:
    """The ends of a block's documents within its ids."""
    return EliasFano(block["n_docs"], block["low_bits"], block["low"], block["high"], block["samples"])


def document_ids(block: dict, i: int) -> np.ndarray:
    """The ids of one document of a block, found by two selects."""
    bounds = block_bounds(block)
    begin, end = bounds.select(i - 1) if i else 0, bounds.select(i)
    return np.frombuffer(block["ids"], f"<u{block['id_bytes']}", end - begin, begin * block["id_bytes"])


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token file lies, with a checksum of what stands there.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as unsigned 32-bit integers).
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("shard").agg(
        F.sum(F.length("ids") / F.col("id_bytes")).cast("long").alias("size"))
    # One row for each file part, however many documents there are.
    before = sizes.selectExpr("shard", "sum(size) over (order by shard) - size as before")

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "doc_ids"}
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4")
                ends = block_bounds(block).decode()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["shard"]] * len(ends), pa.int32()), batch.column("doc_ids")[i].values,
                     pa.array(block["shard_start"] + starts), pa.array(ends - starts), pa.array(checks, pa.int64())],
                    ["shard", "doc_id", "shard_start", "n_tokens", "ids_crc32"])

    found = table.mapInArrow(documents, "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def token_offsets(spark: SparkSession, root: str, vocabulary_path: str = "byte_bpe_50k.json") -> DataFrame:
    """Write all documents to a token file below the checkpoint folder and list what it holds."""
    path = work_dir(spark, "token-file")
    write_token_file(id_and_text(read_table(spark, root, "documents")),
                     load_vocabulary(vocabulary_path), path)
    return read_token_file(spark, path)
