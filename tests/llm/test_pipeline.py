"""The corpus pipeline on a small folder of odd tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_odd_and_empty_tables(spark, scratch_dir):
    rng = random.Random(1)

    def text(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))

    # Made up: a benchmark item, a near copy, a text of repeated lines only, nulls, a row stored twice.
    item, base, line = text(40), text(200), "This line stands in two documents."
    rows = [(0, base), (1, base.replace(base.split()[9], "zzz", 1)), (2, f"{text(20)} {item} {text(20)}"), (3, f"{text(60)}\n{line}"),
            (4, f"{line}\n\n \t"), (5, None), (None, text(50)), (3, rows_text := text(70)), (6, ""), (7, rows_text + " " + text(90))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = [(i, t, "en", None, len(t or "")) for i, t in [*rows, rows[0]]]
    for name, data in (("full", docs), ("empty", [])):
        folder = f"{scratch_dir}/{name}"
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.run(spark, f"{scratch_dir}/full").collect()
    ids = [row.doc_id for row in left]
    assert ids.count(0) == 1
    assert {1, 2, 4} & set(ids) == set()
    assert {0, 3, None, 7} <= set(ids)
    assert all(row.round_trip for row in left)
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
