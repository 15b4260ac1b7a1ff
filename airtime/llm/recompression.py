"""Substring deduplication by recompression: cut word sequences that an earlier document has too.

Each round shortens every text twice.  First a run of one symbol becomes a new
symbol, then neighbours become one where the left symbol falls in one half of
the alphabet and the right one in the other.  Names and halves come from
hashes of content, so all machines give equal word sequences equal symbols,
except near their ends.  A repeated passage therefore shows up as a shared
high-level symbol, however it is cut up around.  Spark gathers symbols by name;
where documents share one, the words around it are compared to verify the repeat.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtime.llm.documents import map_chunks, read_table
from airtime.llm.repeats import Rule, Sequence, covered_windows, removed_tokens
from airtime.llm.rolling import StretchHashes, mix
from airtime.llm.suffix_dedup import BYTE_CODES

# Shortest repeated sequence that is cut, in words.
WIDTH = 50
ROUNDS = 3

WORD = re.compile(r"[^\x20\x09-\x0D]+")
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
NONE = np.uint64(np.iinfo(np.uint64).max)


def word_tokens(texts: list[bytes]) -> Sequence:
    """Words parted by ASCII white space, each as a hash of its bytes."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    codes = StretchHashes(BYTE_CODES[data]).of(begin, end)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return Sequence(codes, np.diff(np.searchsorted(begin, text_ends), prepend=0))


@dataclass
class Symbols:
    """Symbols of one level, in text order.

    ``first`` and ``last`` bound the words that decided the symbol: wherever
    these words stand together, so does the symbol.
    """

    name: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    last: np.ndarray
    document: np.ndarray

    def joined(self, heads: np.ndarray, name: np.ndarray, left: np.ndarray, right: np.ndarray) -> Symbols:
        """Each stretch from one head to the next as one symbol.

        ``left`` and ``right`` say which symbols also depended on the neighbour
        on that side.  At the end of a document no window shows what is beyond,
        so such a symbol reaches outside it.
        """
        tails = np.append(heads[1:], len(self.name)) - 1
        first = np.minimum.reduceat(self.first, heads)
        last = np.maximum.reduceat(self.last, heads)
        before, after = np.maximum(heads - 1, 0), np.minimum(tails + 1, len(self.name) - 1)
        inner = (heads > 0) & (self.document[before] == self.document[heads])
        first = np.where(left, np.where(inner, np.minimum(first, self.first[before]), first - (1 << 30)), first)
        inner = (tails + 1 < len(self.name)) & (self.document[after] == self.document[heads])
        last = np.where(right, np.where(inner, np.maximum(last, self.last[after]), last + (1 << 30)), last)
        return Symbols(name, self.begin[heads], first, last, self.document[heads])


def name_runs(symbols: Symbols) -> Symbols:
    """Runs of one symbol become one symbol."""
    new = np.ones(len(symbols.name), bool)
    new[1:] = (symbols.name[1:] != symbols.name[:-1]) | (symbols.document[1:] != symbols.document[:-1])
    heads = np.flatnonzero(new)
    length = np.diff(np.append(heads, len(new))).astype(np.uint64)
    name = symbols.name[heads]
    return symbols.joined(heads, np.where(length > 1, mix(name ^ mix(length)), name),
                          np.ones(len(heads), bool), np.ones(len(heads), bool))


def name_pairs(symbols: Symbols, level: int) -> Symbols:
    """A symbol of the left half and a following one of the right half become one."""
    right = (mix(symbols.name + np.uint64(level)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(right), bool)  # with the symbol before
    joins[1:] = right[1:] & ~right[:-1] & (symbols.document[1:] == symbols.document[:-1])
    heads = np.flatnonzero(~joins)
    paired = np.append(joins, False)[heads + 1]
    second = symbols.name[np.minimum(heads + 1, len(right) - 1)]
    name = np.where(paired, mix(symbols.name[heads] * np.uint64(3) + second), symbols.name[heads])
    return symbols.joined(heads, name, right[heads] & ~paired, ~right[heads] & ~paired)


def recompress(sequence: Sequence, rounds: int = ROUNDS) -> Symbols:
    place = np.arange(len(sequence.codes))
    symbols = Symbols(sequence.codes, place, place, place + 1,
                      np.repeat(np.arange(len(sequence.lengths)), sequence.lengths))
    for level in range(rounds):
        symbols = name_pairs(name_runs(symbols), level)
    return symbols


def shared_symbol(sequence: Sequence, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window's anchor: of the symbols that its words alone decide, the one with the smallest name.

    A window inside a long run, or one that decides no symbol, is its own anchor.
    """
    windows = len(sequence.codes) - width + 1
    symbols = recompress(sequence)
    low = np.maximum(symbols.last - width, 0)
    high = np.minimum(symbols.first, windows - 1)
    usable = np.flatnonzero(low <= high)
    low, high = low[usable], high[usable]
    places = np.uint64((1 << 28) - 1)
    rank = (mix(symbols.name[usable]) & ~places) | usable.astype(np.uint64)

    # Each symbol offers itself to the windows low..high: two spans of a power of two cover them.
    size = np.frexp((high - low + 1).astype(float))[1] - 1
    levels = int(size.max(initial=0)) + 1
    least = np.full((levels, windows), NONE)
    np.minimum.at(least, (size, low), rank)
    np.minimum.at(least, (size, high + 1 - (1 << size)), rank)
    for k in range(levels - 1, 0, -1):
        np.minimum(least[k - 1], least[k], out=least[k - 1])
        half = 1 << k - 1
        np.minimum(least[k - 1, half:], least[k, :windows - half], out=least[k - 1, half:])
    best = least[0]

    found = best != NONE
    chosen = np.where(found, best & places, np.uint64(0)).astype(np.int64)
    start = np.arange(windows)
    anchor = np.where(found, symbols.begin[chosen], len(sequence.codes) + start)
    first = np.where(found, symbols.first[chosen], start)
    last = np.where(found, symbols.last[chosen], start + width)
    return anchor, first, last


def dedupe_word_sequences(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut each word covered by ``width`` consecutive words that also start in a document with a smaller id.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the remaining
    words, joined by spaces) and ``kept_sha256``.  Windows are judged on the
    input.  Null texts have no words; a document without an id keeps everything.
    """

    def cut(chunk: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, kept = [], [], []
        for text, firsts, counts in zip(*(chunk.column(c) for c in ("text", "firsts", "counts")), strict=True):
            words = WORD.findall(text.as_py())
            n_words.append(len(words))
            if firsts.is_valid:
                gone = removed_tokens(firsts.values.to_numpy(), counts.values.to_numpy(), width, len(words))
                words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
            n_removed.append(n_words[-1] - len(words))
            kept.append(" ".join(words))
        digests = [hashlib.sha256(k.encode()).hexdigest() for k in kept]
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.string()),
             pa.array(digests)], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    found = covered_windows(docs, Rule(width, word_tokens, shared_symbol))
    return map_chunks(found, cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What recompression finds and removes in each document."""
    return dedupe_word_sequences(read_table(spark, root, "documents")).drop("kept")
