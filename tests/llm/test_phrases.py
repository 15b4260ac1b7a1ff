"""Phrase collocations against counting every phrase by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from airtime.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase string, shard string"


def corpus() -> list[tuple]:
    """Invented texts with set phrases, all kinds of breaks and spaces, nulls and a repeated row."""
    rng = random.Random(4)
    common = ["in the end", "ad hoc", "a b a b a b", "The End", "x\ty", "new york city hall steps now", "é漢 ß"]

    def text() -> str:
        parts = [rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(6)}" for _ in range(rng.randrange(60))]
        return "".join(part + rng.choice([" ", " ", " ", "  ", "\t ", ". ", ",", "\n", "\r\n", "\xa0 "]) for part in parts)

    rows = [(i, text(), rng.choice(["en", "en", "en", "de", None]), "n", "p", "s") for i in range(150)]
    return [*rows, (1, None, "en", "n", "p", "s"), (None, "", "fr", "n", "p", "s"), rows[3], (7, "ha " * 3000, "en", "n", "p", "s")]


def brute_force(rows: list[tuple], top: int, fewest: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    words: Counter = Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        held = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in held:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("shard_bytes", "top", "fewest"), [(16_000_000, 2000, 4), (900, 7, 10), (900, 2000, 100)])
def test_all_phrases(spark, monkeypatch, shard_bytes, top, fewest):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame(corpus(), SCHEMA).repartition(3)
    found = sorted(tuple(row) for row in phrases.collocations(docs, top, fewest).collect())
    assert found == brute_force(corpus(), top, fewest)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "", "")], SCHEMA)).count() == 0
