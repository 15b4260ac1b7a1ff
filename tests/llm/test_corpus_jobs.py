"""The corpus jobs on small invented corpora, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from airtime.llm import (
    bpe,
    decontaminate,
    elias_fano,
    exact_dedup,
    jaccard_join,
    licenses,
    line_dedup,
    quality,
    recompression,
    suffix_dedup,
    token_file,
)
from airtime.llm.documents import stored
from airtime.operators.components import connected_components

SCHEMA = "doc_id long, text string, mark string, n_tokens string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n))


def corpus() -> list[tuple]:
    """Invented rows: copies, near copies, shared passages, runs, odd spaces, nulls, repeated ids and rows."""
    rng = random.Random(5)
    shared, base = sentence(rng, 70), sentence(rng, 160)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 15)}" for _ in range(6)]
    texts += [base, base, base.replace(base.split()[80], "zzz", 1), base + " tail", base.replace(" ", "  ", 3)]
    texts += ["", None, None, " ", "of " * 130, "of " * 90, "é漢😀 " * 60, "\n".join(["x" * 50, "", "b", "c", "d"] * 3)]
    texts += ["word " * 4, "word " * 4, "a" * 5000]
    rows = [(i, text, "m", "n", "r") for i, text in enumerate(texts)]
    # Made up for the test: ids that are missing or used twice, and a row stored twice.
    return [*rows, (None, texts[3], "m", "n", "r"), (7, "another text under a used id", "m", "n", "r"), rows[31], rows[31]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(tokens: dict[int, list], width: int) -> dict[int, np.ndarray]:
    """Brute force: which tokens lie in a window that also starts under a smaller id (ids are unique here)."""
    seen: set = set()
    found = {}
    for i in sorted(tokens):
        windows = [tuple(tokens[i][k:k + width]) for k in range(len(tokens[i]) - width + 1)]
        gone = np.zeros(len(tokens[i]), bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + width] = True
        seen.update(windows)
        found[i] = gone
    return found


def unique(spark):
    rows = [row for row in dict.fromkeys(corpus()) if row[0] is not None and row[1] != "another text under a used id"]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_repeated_strings(spark, docs, nothing):
    rows, table = unique(spark)
    data = {r[0]: (r[1] or "").encode() for r in rows}
    expected = covered({i: list(b) for i, b in data.items()}, 50)
    for row in suffix_dedup.dedupe_substrings(table).collect():
        gone = expected[row.doc_id]
        assert bytes(row.kept) == np.frombuffer(data[row.doc_id], np.uint8)[~gone].tobytes()
        assert (row.n_removed, row.n_bytes) == (gone.sum(), len(gone))
        assert row.n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
    assert suffix_dedup.dedupe_substrings(docs).count() == len(corpus())
    assert suffix_dedup.dedupe_substrings(nothing).count() == 0


def test_repeated_word_sequences(spark, docs, nothing):
    rows, table = unique(spark)
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    expected = covered(words, 50)
    for row in recompression.dedupe_word_sequences(table).collect():
        kept = [w for w, gone in zip(words[row.doc_id], expected[row.doc_id], strict=True) if not gone]
        assert (row.kept, row.n_words) == (" ".join(kept), len(words[row.doc_id]))
    assert recompression.dedupe_word_sequences(docs).count() == len(corpus())
    assert recompression.dedupe_word_sequences(nothing).count() == 0


def test_exact_duplicates(docs, nothing):
    groups: dict[str, list] = {}
    for i, text, *_ in corpus():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    found = exact_dedup.dedupe_exact(docs).collect()
    assert len(found) == len(corpus())
    for row in found:
        ids = by_digest[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
        assert row.kept == (row.doc_id == row.keep_id)
    assert exact_dedup.dedupe_exact(nothing).count() == 0


def test_near_duplicates(spark, docs, nothing):
    rows, table = unique(spark)
    sets = {r[0]: frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1))))
            for r in rows for w in [(r[1] or "").split()]}
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(table).collect()}
    for i, a in sets.items():
        alike = {b for b in sets.values() if b != a and a | b and len(a & b) >= 0.8 * len(a | b)}
        assert found[i].n_links == len(alike)
        for j, b in sets.items():
            if b == a or b in alike:
                assert found[i].class_id == found[j].class_id
    assert jaccard_join.near_duplicates(docs).count() == len(corpus())
    assert jaccard_join.near_duplicates(nothing).count() == 0
    kept = jaccard_join.keep_one_of_each(table)
    assert kept.columns == table.columns
    assert kept.count() == len({r.class_id for r in found.values()})


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(8)
    near, alone, first, second = (sentence(rng, 60) for _ in range(4))
    # Made up for the test: near copies without ids, a row stored twice, an id used twice, and a null text.
    rows = [(None, near), (None, f"{near} tail"), (None, alone), (3, first), (3, first), (3, second), (1, None), (2, "")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [(r.doc_id, r.text and r.text.removesuffix(" tail")) for r in kept]
    assert len(found) == 5
    assert set(found) == {(None, near), (None, alone), (3, first), (3, second), (1, None)}


def test_large_groups_of_near_copies(spark):
    rng = random.Random(3)
    base = sentence(rng, 200).split()
    texts = [" ".join([*base[:i % 190], f"new{i}", *base[i % 190 + 1:]]) for i in range(700)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(0, 699)}


@pytest.mark.parametrize("common", [0.0, 0.3, 0.6])
def test_similar_texts_stay_together_in_large_buckets(spark, monkeypatch, common):
    monkeypatch.setattr(jaccard_join, "SMALL", 20)
    rng = np.random.default_rng(4)
    # Made-up sketches of 1,500 pairs of texts, each alike in about 0.8 of its places.  All share a part of their places,
    # as texts with a common passage do, and the rest takes one of 40 values, so that every bucket is large at first.
    shape = (1500, jaccard_join.PLACES)
    passage = np.arange(jaccard_join.PLACES) + 1000
    one, fresh = rng.integers(0, 40, (2, *shape))
    kind = rng.random(shape)
    one = np.where(kind < common, passage, one)
    other = np.where(kind < jaccard_join.SIMILARITY, one, fresh + 40)
    rows = [(2 * pair + side, sketch.tolist()) for side, part in enumerate((one, other)) for pair, sketch in enumerate(part)]
    texts = stored(spark.createDataFrame(rows, "text_id long, sketch array<int>"), "sketches")
    root = {r.name: r.component for r in connected_components(jaccard_join.candidate_links(texts), []).collect()}
    together = sum(root.get(2 * pair, -1) == root.get(2 * pair + 1, -2) for pair in range(len(one)))
    assert together >= 0.99 * len(one)
    # Texts that only share the passage are no candidates, so most pairs stay alone.
    assert len(set(root.values())) > len(one) / 2


def test_look_alike_texts_make_no_more_paths(spark):
    rng = np.random.default_rng(6)
    # Made-up sketches of unlike texts that agree in 0.55 of their places.
    passage, own = np.arange(jaccard_join.PLACES), rng.integers(1000, 1 << 30, (4000, jaccard_join.PLACES))
    sketches = np.where(rng.random(own.shape) < 0.55, passage, own)
    texts = spark.createDataFrame(list(enumerate(sketches.tolist())), "text_id long, sketch array<int>")
    drawn = texts.where("text_id < 16").agg(F.collect_list("sketch").alias("drawn"))
    usual = drawn.select(jaccard_join.usual_values("drawn").alias("usual"))
    assert usual.first().usual == passage.tolist()
    large = jaccard_join.first_paths(texts).join(texts, "text_id").crossJoin(F.broadcast(usual))
    place = F.get(jaccard_join.unusual_places(1), F.lit(0))
    steps = large.select("text_id", "path", F.array(F.xxhash64(place, F.get("sketch", place))).alias("steps"))
    after = jaccard_join.next_paths(steps, 1)
    assert after.count() == 4000 * jaccard_join.paths_needed()
    assert after.groupBy("path").count().agg(F.max("count")).first()[0] <= jaccard_join.SMALL


def test_repeated_lines(spark, docs, nothing):
    long = "a line that is long enough to go by itself, wherever it stands"
    rows = [(1, f"{long}\nshort\nb\n\nc\nend"), (2, f"intro\n{long}\nshort\nother"), (3, "x\nshort\nb\nc\ny"),
            (4, None), (5, ""), (6, f"{long}\nnew\n{long}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedupe_lines(table).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("intro\nother", 2), 3: ("x\ny", 3), 4: (None, 0), 5: ("", 0),
                     6: ("new", 2)}
    assert line_dedup.dedupe_lines(docs).columns == [*docs.columns, "removed_lines"]
    assert line_dedup.dedupe_lines(docs).count() == len(corpus())
    assert line_dedup.dedupe_lines(nothing).count() == 0


def test_short_repeated_runs_go_by_their_total_length(spark):
    rows = [(1, "All rights reserved.\nLes.\nnine char\n\nnine more\nx"), (2, "one\nAll rights reserved.\ntwo\nLes."),
            (3, "nine char\nnine more\nthree"), (4, "nine more\nnine char\nLes.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.dedupe_lines(table).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("one\ntwo\nLes.", 1), 3: ("three", 2), 4: (rows[3][1], 0)}


def test_benchmark_leaks(spark, docs, nothing):
    rng = random.Random(9)
    items = [(i, sentence(rng, 60)) for i in range(4)] + [(9, None), (10, "too short")]
    words = items[1][1].split()
    near = " ".join([*words[:30], "changed", *words[31:]])
    rows = [(1, f"{sentence(rng, 30)} {items[0][1].upper()}, {sentence(rng, 30)}"), (2, f"start {near} end"),
            (3, sentence(rng, 300)), (4, " ".join(items[2][1].split()[:30])), (5, None), (None, items[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(table, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (None, 3)}
    assert found[1, 0].similarity == 1 and found[1, 0].start == 30
    assert found[2, 1].similarity == pytest.approx(51 / 61)
    assert {r.doc_id for r in decontaminate.drop_leaks(table, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_items_with_repeated_and_missing_ids(spark):
    rng = random.Random(12)
    items = [(1, sentence(rng, 40)), (1, sentence(rng, 40)), (None, sentence(rng, 30)), (2, sentence(rng, 40))]
    rows = [(i, f"{sentence(rng, 9)} {text} {sentence(rng, 9)}") for i, (_, text) in enumerate(items)]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame([*items, items[3]], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, None), (3, 2)]


@pytest.mark.parametrize(("text", "labels"), [
    ("Apache License, Version 1.1", ""), ("Apache Licence, Version 2.0", "apache-2"), ("Mozilla Public License Version 1.1", ""),
    ("GNU General Public License version 1", ""), ("GNU Genral Public License, version 3", "gpl-3")])
def test_versions_are_no_misspellings(text, labels):
    assert licenses.NoticeScanner(licenses.BASE_PHRASES, licenses.NOTICES).scan(text)[5] == labels


def test_licenses(docs, nothing, spark):
    rows = [(1, "Released under the MIT License. Also UNDER THE MIT LICENSE"), (2, "under the mti license"), (3, None),
            (4, "Apache-License, (Version) 2; cc by nc"), (5, "under the mit licenses and más")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (10, 2, 1, 6)
    assert (found[1].base_labels, found[1].labels, found[1].score) == ("mit", "mit", 1.0)
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels) == (0, 0, None, "")
    assert (found[4].n_base, found[4].base_labels) == (2, "apache-2,cc-by-nc")
    assert (found[5].n_base, found[5].labels, found[5].n_words) == (0, "mit", 6)
    assert licenses.scan_licenses(docs).count() == len(corpus())
    assert licenses.scan_licenses(nothing).count() == 0


def test_quality(spark, docs, nothing, sf01_dir):
    scored = quality.quality_scores(spark, sf01_dir).where("held_out")
    labels = spark.read.parquet(f"{sf01_dir}/labels.parquet")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    model = quality.train(nothing, labels)
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == len(corpus())
    assert quality.keep_accepted(docs, model).columns == docs.columns


def test_quality_is_learned_from_every_labelled_text(spark):
    # Made up for the test: more texts than fit a small sample, a third of them shouting.
    ids = spark.range(24_000).withColumnRenamed("id", "doc_id")
    text = F.concat(F.when(F.col("doc_id") % 3 == 0, "BUY NOW! ").otherwise("a quiet line "), F.repeat(F.lit("word "), (F.col("doc_id") % 97).cast("int")))
    docs = ids.select("doc_id", text.alias("text"))
    labels = ids.select("doc_id", F.when(F.col("doc_id") % 30 < 2, 1).when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    model = quality.train(docs, labels)
    used = docs.join(labels, "doc_id").where(~quality.held_out()).collect()
    features = np.array([quality.text_features(r.text) for r in used])
    good = np.array([r.quality == 1 for r in used])
    assert np.allclose(model.mean, features.mean(axis=0), atol=1e-9)
    # At the best weights the pull of all pairs and of the ridge cancel out.
    standard = model.standard(features)
    worth = standard @ model.weights
    wrong = 1 / (1 + np.exp(worth[good][:, None] - worth[~good][None, :]))
    pull = (wrong.sum(axis=1) @ standard[good] - wrong.sum(axis=0) @ standard[~good]) / wrong.size
    assert np.abs(pull - 1e-3 * model.weights).max() < 1e-4


def test_token_ids_match_the_rank_rule(docs, nothing):
    vocabulary = bpe.load_vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(vocabulary), special_tokens={})
    tokens = bpe.encode_documents(docs, vocabulary)
    for row in bpe.decode_documents(tokens, vocabulary).collect():
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    for row in bpe.encode_and_decode(docs, vocabulary).collect():
        assert row.round_trip and row.ids == plain.encode_ordinary(bytes(row.decoded).decode())
    assert bpe.encode_documents(nothing, vocabulary).count() == 0
    assert bpe.encode_and_decode(nothing, vocabulary).count() == 0


def test_token_file(spark, docs, nothing, scratch_dir):
    vocabulary = bpe.load_vocabulary("byte_bpe_50k.json")
    rows, table = unique(spark)
    token_file.write_token_file(table, vocabulary, f"{scratch_dir}/tokens")
    tokenizer = bpe._tokenizer(vocabulary)
    start = 0
    found = {r.doc_id: r for r in token_file.read_token_file(spark, f"{scratch_dir}/tokens").collect()}
    for i, text, *_ in sorted(rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    block = spark.read.parquet(f"{scratch_dir}/tokens").first().asDict()
    assert token_file.document_ids(block, 0)[-1] == 0
    token_file.write_token_file(nothing, vocabulary, f"{scratch_dir}/none")
    assert token_file.read_token_file(spark, f"{scratch_dir}/none").count() == 0


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, step in ((0, 5), (1, 0), (700, 1), (900, 3000)):
        values = np.cumsum(rng.integers(0, step + 1, n))
        coded = elias_fano.EliasFano.encode(values)
        assert coded.decode().tolist() == values.tolist() == [coded.select(i) for i in range(n)]
