"""Byte-level BPE: encode texts to token ids and decode ids to the same bytes.

The tokenizers library does the merging.  Two facts keep it fast on a corpus:
no pre-token spans the border between a non-space and the white space after
it, so a text can be cut there without changing a single id; and a corpus
repeats most of those pieces.  Each task therefore encodes a piece when it
first meets it and looks it up from then on.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from airtime.llm.documents import id_and_text, read_table, text_chunks

# How texts are cut before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters with the Unicode property White_Space, which \s stands for in the pattern above.
SPACES = "\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
CUT = regex.compile(SPLIT_PATTERN)
# Cutting before each single space is right unless one of these occurs.
MARK = "\x01"
UNEVEN_SPACES = f"[{SPACES}] |^ | $|^$|{MARK}"
# Two more places where no token can span.  Between a letter and the punctuation that ends its word (an apostrophe
# may begin a contraction, so none may be near), and after a lone line break: only a space joins the word after it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
CLOSING = rf"([{LETTERS}])([{PUNCTUATION}]+)(\s|$)"
LINE_START = f"([^{SPACES}])\n([^{SPACES}])"
# Pieces that the split pattern leaves whole.
PLAIN = re.compile(f" ?[{LETTERS}]+|[{PUNCTUATION}]+")

# Pieces a task remembers before it forgets the older ones: bounds its memory, not its result.
REMEMBERED_PIECES = 400_000
# Text encoded at once: the more, the fewer lookups of repeated pieces.
CHUNK_BYTES = 2_000_000
# Pieces that go to the library in one string.
GROUP = 256


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Bytes that print as themselves in Latin-1 keep their character; the others
    take the characters from U+0100 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 token, space, rank on each line."""
    pairs = (line.split() for line in text.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges by rank: of all neighbours whose union is a token, the lowest rank goes first.

    The library wants an ordered list of merges.  Every way to cut a token in
    two tokens is one, at the token's own rank; of cuts of one token the
    longest left part comes first, as merging runs from the left.
    """
    chars = byte_characters()
    spell = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [(spell[token[:i]], spell[token[i:]])
              for token in sorted(ranks, key=ranks.__getitem__)
              for i in range(len(token) - 1, 0, -1)
              if token[:i] in ranks and token[i:] in ranks]
    vocabulary = {spell[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def load_vocabulary(path: str) -> str:
    """A tokenizer file's text (a few megabytes): a ``.tiktoken`` rank file or the library's own JSON.

    A bare file name is looked up in the folder ``TOKENIZER_DIR``.  The file
    belongs to the installation, so the driver reads it and its text travels
    with the tasks.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return file.read()


def _tokenizer(vocabulary: str) -> Tokenizer:
    if vocabulary.lstrip().startswith("{"):
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer
    return tokenizer_from_ranks(read_ranks(vocabulary))


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes behind each id: the byte table read backwards."""
    if vocabulary.lstrip().startswith("{"):
        values = {char: byte for byte, char in enumerate(byte_characters())}
        spelled = json.loads(vocabulary)
        table = {i: bytes(values[c] for c in token) for token, i in spelled["model"]["vocab"].items()
                 if all(c in values for c in token)}
        return table | {t["id"]: t["content"].encode() for t in spelled.get("added_tokens", [])}
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[0]:starts[0] + lengths[0]]``, then the next run, and so on, in one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class PieceMemory:
    """Encodes Arrow arrays of texts; remembers the ids of each piece it has met.

    Subclasses say how a text is cut and how new pieces become ids.
    """

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        """Each text's pieces."""
        raise NotImplementedError

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """One list of ids for each text (nulls count as empty)."""
        pieces = self.cut(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pieces.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.number) + len(distinct) > REMEMBERED_PIECES:
            self._forget_older()
        find = self.number.get
        numbers = np.array([find(piece, -1) for piece in distinct], np.int64)
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self.number) + np.arange(len(new))
        self._learn([distinct[i] for i in new.tolist()])
        at = numbers[coded.indices.to_numpy()] if distinct else np.zeros(0, np.int64)
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ends[pieces.offsets.to_numpy()].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(take_runs(self.ids, self.starts[at], lengths)))

    def _forget_older(self) -> None:
        """Drop the pieces met first, so that half of the room is free."""
        first = max(0, len(self.number) - REMEMBERED_PIECES // 2)
        if first:
            begin = self.starts[first]
            self.number = {piece: i for i, piece in enumerate(list(self.number)[first:])}
            self.ids, self.starts, self.lengths = self.ids[begin:], self.starts[first:] - begin, self.lengths[first:]

    def _learn(self, pieces: list[str]) -> None:
        if not pieces:
            return
        ids, lengths = self.encode_pieces(pieces)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces)), strict=True))


class PieceEncoder(PieceMemory):
    """Byte-level BPE by a vocabulary file."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = _tokenizer(vocabulary)
        # Pieces arrive spelled out and cut, with a tab (never a spelled byte) between the parts.
        self.tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\t")
        # No UTF-8 text holds the byte 255, so it can stand for the tab until all parts are spelled at once.
        self.chars = dict(enumerate(byte_characters())) | {255: "\t"}

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        """White space stays at the head of the piece that follows it; closing punctuation is a piece of its own."""
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACES)
        marked = pc.replace_substring_regex(texts, CLOSING, f"\\1{MARK}\\2\\3")
        marked = pc.replace_substring_regex(marked, LINE_START, f"\\1\n{MARK}\\2")
        marked = pc.replace_substring(marked, " ", MARK + " ")
        pieces = pc.split_pattern(marked, MARK)
        if not pc.any(uneven).as_py():
            return pieces
        lists = [PIECE.findall(texts[i].as_py()) if odd else pieces[i].as_py()
                 for i, odd in enumerate(uneven.to_pylist())]
        return pa.array(lists, pa.large_list(pa.large_string()))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cut by the pattern, spelled byte by byte, merged by the library."""
        plain = PLAIN.fullmatch
        parts = [(piece,) if plain(piece) else CUT.findall(piece) for piece in pieces]
        joined = ["\udcff".join(chain.from_iterable(parts[i:i + GROUP])).encode("utf-8", "surrogateescape")
                  .decode("latin-1").translate(self.chars) for i in range(0, len(parts), GROUP)]
        ids, lengths = [], []
        for at, coded in enumerate(self.tokenizer.encode_batch(joined, add_special_tokens=False)):
            words = np.array(coded.word_ids, np.int64)
            ends = np.cumsum([len(cut) for cut in parts[at * GROUP:(at + 1) * GROUP]])
            lengths.append(np.diff(np.searchsorted(words, ends), prepend=0))
            ids.append(np.array(coded.ids, np.int32))
        return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=2)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """One encoder for each Python worker, so later tasks profit from what earlier ones met."""
    return PieceEncoder(vocabulary)


class TokenTable:
    """The byte strings of all ids in one buffer, to decode many lists at once."""

    def __init__(self, vocabulary: str):
        table = token_bytes(vocabulary)
        strings = [table.get(i, b"") for i in range(max(table) + 1)]
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids.  Characters split over several ids come together again."""
        flat = ids.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(self.lengths[flat])])
        counts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        offsets = pa.array(ends[counts].astype(np.int64))
        data = take_runs(self.bytes, self.starts[flat], self.lengths[flat])
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets.buffers()[1], pa.py_buffer(data)])


@lru_cache(maxsize=2)
def token_table(vocabulary: str) -> TokenTable:
    return TokenTable(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of each whole text.

    A null or empty text has an empty list.  Rows keep their order and columns
    (a column already named ``ids`` is replaced); repeated rows stay repeated.
    """
    docs = docs.drop("ids")
    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            for chunk in text_chunks(batch, column, CHUNK_BYTES):
                yield chunk.append_column("ids", encoder.encode(chunk.column(column)))

    return docs.mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, vocabulary: str, to: str = "decoded") -> DataFrame:
    """``tokens`` with a binary column ``to``: the bytes that the list ``ids`` stands for.

    A null list gives no bytes; ids outside the vocabulary stand for none.
    """
    tokens = tokens.drop(to)
    schema = StructType([*tokens.schema, StructField(to, BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part.append_column(to, table.decode(part.column("ids")).cast(pa.binary()))

    return tokens.mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, the bytes they stand for, in place of ``text``; ``round_trip`` compares the two.

    Both ways run in one worker, which needs less memory than a worker for each.
    A null text counts as empty; columns already named like the new ones are replaced.
    """
    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType()),
             StructField("round_trip", BooleanType())]
    docs = docs.drop(*(field.name for field in added))
    kept = [field for field in docs.schema if field.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = piece_encoder(vocabulary), token_table(vocabulary)
        for batch in batches:
            for chunk in text_chunks(batch, "text", CHUNK_BYTES):
                texts = pc.fill_null(chunk.column("text"), "").cast(pa.binary())
                ids = encoder.encode(chunk.column("text"))
                decoded = table.decode(ids).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(chunk.column(field.name) for field in kept), ids, decoded, pc.equal(texts, decoded)],
                    [field.name for field in [*kept, *added]])

    return docs.mapInArrow(run, StructType([*kept, *added]))


def token_digests(spark: SparkSession, root: str, vocabulary_path: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the decoded bytes) and ``round_trip``,
    which says whether those bytes are the text.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    decoded = encode_and_decode(id_and_text(read_table(spark, root, "documents")), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "round_trip",
    )


def encode_and_verify(docs: DataFrame, vocabulary_path: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``, ``n_tokens``, and ``round_trip``: whether the ids decode to the text."""
    tokens = encode_and_decode(docs, load_vocabulary(vocabulary_path)).drop("decoded")
    return tokens.withColumn("n_tokens", F.size("ids").cast("long"))
