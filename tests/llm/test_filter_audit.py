"""The filter audit against a brute-force run of every order."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from airtime.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, mask string, n string"


def corpus() -> list[tuple]:
    """Invented texts that fail different filters, with copies across languages, nulls and repeated ids."""
    rng = random.Random(3)

    def words(n: int, pool: int) -> str:
        return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))

    texts = [None, "", " \t ", "short", "é" * 9 + "A", words(99, 9999), words(100, 99999), words(120, 20),
             words(110, 99999).upper(), words(130, 99999) + " #", "A|B " * 60, words(3000, 40).title(), "\n" + words(150, 10**6)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "p", "m", "n") for i in range(90)]
    return [*rows, (None, texts[3], "en", "p", "m", "n"), (None, "seen once", "en", "p", "m", "n"), rows[0], rows[7]]


def failures(text: str) -> set[str]:
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    found = {"A"} if len(words) < 100 else set()
    if 100 * len(set(words)) < 80 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
        found.add("C")
    return found | ({"D"} if set(text) & set("#$%&*|") else set())


def brute_force(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    first: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = [(lang or "", failures(text or "") | ({"E"} if i is not None and i > first[text or ""] else set()),
             labels.get(i, (0, 0))) for i, text, lang, *_ in rows]
    found = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in own if name in d[1]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in own),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
        for (of, order, step), counts in found.items():
            if of == part:
                counts.append(shapley[order[step - 1]])
    return found


@pytest.mark.parametrize("parts", [1, 5])
def test_every_order(spark, parts):
    rows, rng = corpus(), random.Random(8)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 90, 2)}
    rated = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(parts), rated).collect()
    expected = brute_force(rows, labels)
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == expected


def test_no_documents(spark):
    rated = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), rated).count() == 0
