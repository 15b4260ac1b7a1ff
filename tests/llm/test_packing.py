"""Packed sequences against the tokenizers library and the rules of the tape."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtime.llm import bpe, packing

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    tokenizer.encode_special_tokens = True
    return lambda texts: [row.ids for row in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_of_odd_texts(library):
    # Made up: letters, accents, marks and spaces in any order.
    rng = random.Random(2)
    letters = [*"aZé.,'!`~ßñİΣς漢9#\n\t  \x85\xa0́\x0b\x1c", "'s", "'LL", " 's", "<|endoftext|>", "Å", "Å"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(12))) for _ in range(30_000)]
    encoder = packing.WordEncoder(bpe.load_vocabulary(FILE))
    assert encoder.encode(pa.array(texts)).to_pylist() == library(texts)


def test_forgetting_changes_no_id(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 50)
    encoder = packing.WordEncoder(bpe.load_vocabulary(FILE))
    for start in range(0, 400, 15):
        texts = [f"w{i} tail{i // 2} same" for i in range(start, start + 20)]
        assert encoder.encode(pa.array(texts)).to_pylist() == library(texts)
        assert len(encoder.number) < 150


def test_every_id_lies_in_one_piece(spark, library):
    rng = random.Random(6)
    texts = [None, "", " ", "one", "Un Été, l'arbre!", "x" * 3000, "long text " * 9000]
    rows = [(i, rng.choice(texts), 1, 2, "x") for i in range(60)] + [(None, "no id", 1, 2, "x"), (3, "id used twice", 1, 2, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, shard int, ids string").repartition(4)
    pieces = packing.pack_documents(docs, bpe.load_vocabulary(FILE)).cache()
    found = pieces.orderBy("sequence_id", "offset").collect()

    tape = b"".join(row.ids for row in found)
    lengths: dict[int, int] = {}
    for row in found:
        assert row.offset == lengths.get(row.sequence_id, 0)
        assert len(row.ids) == 4 * row.length > 0
        lengths[row.sequence_id] = row.offset + row.length
    assert sorted(lengths) == list(range(len(lengths)))
    assert all(lengths[i] == 2048 for i in range(len(lengths) - 1))

    documents, at = [], 0
    for row in found:
        if row.start == 0:
            documents.append((row.doc_id, np.frombuffer(tape, "<u4", row.doc_tokens, at).tolist()))
        at += 4 * row.length
    ids = library([text or "" for _, text, *_ in rows])
    key = lambda pair: (pair[0] or -1, pair[1])
    assert sorted(documents, key=key) == sorted(((r[0], [*own, 1]) for r, own in zip(rows, ids, strict=True)), key=key)

    whole = packing.assemble(pieces).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in whole) == tape
    assert [r.crc for r in pieces.orderBy("sequence_id", "offset").select(F.crc32("ids").alias("crc")).collect()] \
        == [zlib.crc32(row.ids) for row in found]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, bpe.load_vocabulary(FILE)).count() == 0
