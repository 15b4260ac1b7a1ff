"""Packing documents into training sequences: concatenate all ids and cut them at fixed lengths.

Two passes give every document its place without moving any text.  The first
encodes the documents where they lie and writes their ids with a running
position inside each partition.  The partitions' totals, summed up, then turn
those positions into places on one long tape, and the tape is cut every 2048
ids.  Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from airtime.llm.bpe import CHUNK_BYTES, CLOSING, GROUP, LETTERS, PieceMemory, load_vocabulary, take_runs
from airtime.llm.documents import id_and_text, read_table, stored, text_chunks

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
BYTES_PER_ID = 4

LOWER_CASE_WORD = f"^[{LETTERS}]+$"


class WordEncoder(PieceMemory):
    """BPE with word ends, by the tokenizers library and a vocabulary file that drops white space.

    White space only separates, so a text is cut at it; what the vocabulary
    says about normal forms and letter case applies to each piece by itself.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Most pieces are words that the vocabulary's own pattern leaves whole; they need no pattern.
        self.words = Tokenizer.from_str(vocabulary)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        # In this order, as ascii_lower misreads slices and a replacement returns a fresh array.
        return pc.ascii_split_whitespace(pc.ascii_lower(pc.replace_substring_regex(texts, CLOSING, r"\1 \2\3")))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(pa.array(pieces, pa.large_string()), LOWER_CASE_WORD).to_numpy(False)
        words = [pieces[i] for i in np.flatnonzero(whole).tolist()]
        others = [pieces[i] for i in np.flatnonzero(~whole).tolist()]
        coded = self.words.encode_batch([" ".join(words[i:i + GROUP]) for i in range(0, len(words), GROUP)],
                                        add_special_tokens=False)
        coded += self.tokenizer.encode_batch([others[i:i + GROUP] for i in range(0, len(others), GROUP)],
                                             is_pretokenized=True, add_special_tokens=False)
        sizes = [min(GROUP, n - i) for n in (len(words), len(others)) for i in range(0, n, GROUP)]
        found = np.concatenate([np.bincount(np.array(group.word_ids, np.int64), minlength=size)
                                for group, size in zip(coded, sizes, strict=True)])
        ids = np.concatenate([np.array(group.ids, np.int32) for group in coded])
        # Back from "words, then others" to the order of the pieces.
        order = np.argsort(np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)]))
        return take_runs(ids, (np.cumsum(found) - found)[order], found[order]), found[order]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each Python worker, so later tasks profit from what earlier ones met."""
    return WordEncoder(vocabulary)


def encode_in_place(docs: DataFrame, vocabulary: str) -> DataFrame:
    """First pass: each document's ids, closed by the end id, and its place within its partition.

    Columns: ``shard`` (the partition), ``place`` (ids before the document
    there), ``doc_id``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers).  Write the result before using it: a shard is what one
    task saw.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, place = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                lists = encoder.encode(chunk.column("text"))
                ends = lists.offsets.to_numpy()[1:].astype(np.int64)
                ids = np.insert(lists.values.to_numpy(), ends, END_OF_DOCUMENT).astype("<u4")
                ends += np.arange(1, len(ends) + 1)
                starts = np.concatenate([[0], ends[:-1]])
                data = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                    None, pa.py_buffer(np.concatenate([[0], ends]) * BYTES_PER_ID), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), shard, np.int32)), pa.array(place + starts), chunk.column("doc_id"),
                     pa.array(ends - starts), data.cast(pa.binary())],
                    ["shard", "place", "doc_id", "doc_tokens", "ids"])
                place += len(ids)

    return docs.mapInArrow(run, "shard int, place long, doc_id long, doc_tokens long, ids binary")


def cut_sequences(tokens: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Second pass: one row for each piece of a document, with the sequence it lies in."""
    totals = tokens.groupBy("shard").agg(F.sum("doc_tokens").alias("total"))
    # One row for each input partition, however many documents there are.
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    tape = tokens.join(F.broadcast(before), "shard").withColumn("begin", F.col("before") + F.col("place"))
    end = F.col("begin") + F.col("doc_tokens")
    pieces = tape.select("*", F.explode(F.sequence(F.expr(f"begin div {length}"), F.floor((end - 1) / length)))
                         .alias("sequence_id"))
    first = F.greatest(F.col("begin"), F.col("sequence_id") * length)
    last = F.least(end, (F.col("sequence_id") + 1) * length)
    return pieces.select(
        "doc_id", (first - F.col("begin")).alias("start"), (last - first).alias("length"), "doc_tokens", "sequence_id",
        (first - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", ((first - F.col("begin")) * BYTES_PER_ID + 1).cast("int"),
                    ((last - first) * BYTES_PER_ID).cast("int")).alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of ``length`` ids.

    One row for each piece: ``doc_id``, ``start`` (ids of its document before
    it), ``length``, ``doc_tokens`` (all ids of the document, the end id
    included), ``sequence_id`` (from 0, without gaps), ``offset`` (its place in the sequence) and
    ``ids``.  Null and empty texts hold the end id alone.  Rows without a
    ``doc_id`` or with a repeated one are packed like others, each by itself.
    No documents give no pieces.
    """
    return cut_sequences(stored(encode_in_place(id_and_text(docs), vocabulary), "packed-ids"), length)


def assemble(pieces: DataFrame) -> DataFrame:
    """Whole sequences for training: ``sequence_id``, ``ids``, and the ``bounds`` at which its documents start."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("ids"),
        F.col("parts.offset").alias("bounds"), F.col("parts.doc_id").alias("doc_ids"))


def packed_pieces(spark: SparkSession, root: str, vocabulary_path: str = "word_bpe_49k.json") -> DataFrame:
    """The pieces of all documents, with a checksum in place of their ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), load_vocabulary(vocabulary_path))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
