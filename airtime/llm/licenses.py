"""License scan: find short license notices in texts, also where they are misspelled.

A notice with up to ``k`` edits still contains one of ``k + 1`` pieces of it
unchanged.  An automaton finds all pieces in one pass over the text; only
around them does the regex library look for the notice within ``k`` errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from airtime.llm.documents import id_and_text, map_chunks, read_table

# Phrases whose exact places are counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices, looked for like the base phrases and allowed some errors.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
NUMBER = regex.compile("[0-9]+")
# One edit is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, notices array<struct<label:string,first_word:long,text:string,errors:int>>")

# Lower-cases A-Z and turns every other ASCII character than 0-9 and a-z into a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class NoticeScanner:
    def __init__(self, base: dict[str, str], notices: dict[str, str]):
        self.base = base
        self.labels = notices | base
        self.patterns, seeds = {}, {}
        for phrase in self.labels:
            errors = len(phrase) // CHARS_PER_ERROR
            self.patterns[phrase] = errors, regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase)}){{e<={errors}}}(?= )")
            cuts = [len(phrase) * i // (errors + 1) for i in range(errors + 2)]
            for begin, end in zip(cuts, cuts[1:], strict=False):
                seeds.setdefault(phrase[begin:end], []).append((phrase, begin))
        self.seeds = ahocorasick.Automaton()
        for seed, where in seeds.items():
            self.seeds.add_word(seed, (len(seed), where))
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple:
        words = text.encode().translate(WORD_BYTES).split()
        plain = f" {b' '.join(words).decode()} "
        exact, near = self._search(plain)
        word_at = self._word_numbers(plain, [start for start, _ in exact] + [m[0] for m in near])
        places = [word_at[start] for start, _ in exact]
        found = [(self.labels[p], word_at[s], plain[s:e], errors) for s, e, errors, p in near]
        labels = {label for label, *_ in found} | {self.base[p] for _, p in exact}
        score = max([1 - errors / len(p) for *_, errors, p in near], default=0.0)
        return (len(words), len(exact), min(places, default=None), max(places, default=None),
                ",".join(sorted({self.base[p] for _, p in exact})), ",".join(sorted(labels)), score,
                [dict(zip(("label", "first_word", "text", "errors"), f, strict=True)) for f in found])

    def _search(self, plain: str) -> tuple[list, list]:
        """Exact places of base phrases, and of overlapping notices the one with the fewest errors."""
        exact, near, tried = set(), [], set()
        for last, (length, where) in self.seeds.iter(plain):
            for phrase, begin in where:
                start = last + 1 - length - begin
                if (start, phrase) in tried:
                    continue
                tried.add((start, phrase))
                errors, pattern = self.patterns[phrase]
                if start > 0 and plain.startswith(f" {phrase} ", start - 1):
                    near.append((start, start + len(phrase), 0, phrase))
                    if phrase in self.base:
                        exact.add((start, phrase))
                elif errors:
                    low = max(0, start - errors - 1)
                    match = pattern.search(plain, low, start + len(phrase) + errors + 1)
                    # Version 1 is no misspelling of version 2.
                    if match and NUMBER.findall(match[0]) == NUMBER.findall(phrase):
                        near.append((*match.span(), sum(match.fuzzy_counts), phrase))
        best: list[tuple] = []
        for hit in sorted(near, key=lambda m: (m[0], m[2], -m[1], m[3])):
            if not best or hit[0] >= best[-1][1]:
                best.append(hit)
            elif hit[2] < best[-1][2]:
                best[-1] = hit
        return sorted(exact), best

    @staticmethod
    def _word_numbers(plain: str, starts: list[int]) -> dict[int, int]:
        numbers, number, at = {}, 0, 1
        for start in sorted(set(starts)):
            number += plain.count(" ", at, start)
            numbers[start], at = number, start
        return numbers


@lru_cache(maxsize=4)
def _scanner(base: tuple, notices: tuple) -> NoticeScanner:
    return NoticeScanner(dict(base), dict(notices))


def scan_licenses(docs: DataFrame, base: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """License notices of each document, over its whole text.

    ``n_words`` counts words; ``n_base``, ``first_word`` and ``last_word`` tell
    where base phrases stand word for word; ``labels`` also has those of other
    and of misspelled notices, listed in ``notices`` with the words found.
    Numbers in a notice must stand as they are.  ``score`` is 1 for a notice without errors, less with errors, 0 for none.
    Null and empty texts have no words and no labels.
    """
    key = tuple((base or BASE_PHRASES).items()), tuple((NOTICES if notices is None else notices).items())

    def scan(chunk: pa.RecordBatch) -> pa.RecordBatch:
        scanner = _scanner(*key)
        rows = [scanner.scan(text) for text in chunk.column("text").to_pylist()]
        columns = list(zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, ARROW_TYPES, strict=True))], NAMES)

    return map_chunks(id_and_text(docs), scan, SCHEMA)


NAMES = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
ARROW_TYPES = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("text", pa.string()), ("errors", pa.int32())]))]


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license scan over every document."""
    return scan_licenses(read_table(spark, root, "documents"))
