"""Phrase collocations: word sequences that occur far more often than their parts would by chance.

The corpus is indexed in shards, where it lies.  A shard's index is the
Burrows-Wheeler permutation of its word ids: rows stand in the order of the
words that follow, so all places of a phrase are one interval of rows, and the
permutation leads from each row to the row one word on.  A phrase therefore
grows by one word at either end through one look along the permutation: the
interval of "a b" meets that of "b c" in the interval of "a b c".

Shards extend their intervals by a word at a time.  Their counts are summed,
and only phrases frequent in the whole corpus are extended again, so no shard
enumerates phrases that cannot matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airtime.llm.bpe import take_runs
from airtime.llm.documents import map_chunks, read_table, stored

LONGEST = 5
FEWEST_PLACES = 100
TOP = 2000

# Text indexed as one shard.  Indexing takes about 25 times as much memory.
SHARD_BYTES = 6_000_000

BREAKS = r"[.,;:!?\n-\r]+"
NO_LANGUAGE = "und"

INDEX = ("following binary, langs array<string>, words array<string>, row binary, n binary, "
         "totals array<struct<lang:string,n:bigint>>")
WORDS = "bucket long, at long, langs array<string>, words array<string>, row binary, n binary"
WORD_PLACES = "shard long, row binary, n binary, id binary, phrases array<struct<id:bigint,lang:string,phrase:string,a:bigint>>"
SHARES = "bucket long, at long, row binary, n binary, head binary, tail binary"
PLACES = "shard long, row binary, n binary, id binary, phrases array<struct<id:bigint,head:bigint,tail:bigint,a:bigint>>"

# An odd multiplier that spreads ids over the upper bits.
MIX = np.int64(0x9E3779B97F4A7C1)


def one_list(values: pa.Array) -> pa.ListArray:
    """An array with one row, the list of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes that compress well: all lowest bytes first, then all second ones, and so on."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: Iterable[bytes], kind: str) -> np.ndarray:
    """The integers of several packed strings, one after the other."""
    size = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(size, -1).T).view(kind).ravel() for part in data]
    return np.concatenate([np.zeros(0, kind), *parts])


def pack_shares(groups: np.ndarray, columns: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Deal rows out by group: the groups that occur, and each one's share of every column, packed."""
    order = np.argsort(groups, kind="stable")
    used, first = np.unique(groups[order], return_index=True)
    ends = np.append(first, len(order))[1:]
    return used, {name: pa.array([pack(part) for part in map(values[order].__getitem__, map(slice, first, ends))], pa.binary())
                  for name, values in columns.items()}


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys in order."""
    order = np.argsort(keys).astype(np.int32)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0, dtype=np.int32)
    return ranks


def _later(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved forward by so many places; zeros follow the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def following_rows(words: np.ndarray) -> np.ndarray:
    """The index of a sequence of word ids: for each row, the row of the place one word on.

    Rows are the places in the order of the ``LONGEST`` words from there.
    """
    ranks, width = words, 1
    while width < LONGEST:
        step = min(width, LONGEST - width)
        # Windows of ``width`` words that start ``step`` later reach ``step`` words further.
        ranks = _ranks(ranks.astype(np.int64) * (int(ranks.max()) + 1) + _later(ranks, step))
        width += step
    places = np.argsort(ranks).astype(np.int32)
    rows = np.empty(len(places), np.int32)
    rows[places] = np.arange(len(places), dtype=np.int32)
    return rows[(places + 1) % len(places)]


def index_shard(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """One shard from documents (``lang``, ``text``): its index, and each word's language, first row and count."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    # Lower case comes last: ascii_lower misreads slices, and a replacement returns a fresh array.
    texts = pc.ascii_lower(pc.replace_substring(pc.replace_substring_regex(texts, BREAKS, " . "), "\t", " "))
    blank, stop, space = (pa.scalar(sign, pa.large_string()) for sign in ("", ".", " "))
    tokens = pc.split_pattern(pc.binary_join_element_wise(texts, stop, space), " ")
    coded = tokens.values.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    languages = pc.fill_null(batch.column("lang"), NO_LANGUAGE).dictionary_encode()
    spoken = np.repeat(languages.indices.to_numpy().astype(np.int64), np.diff(tokens.offsets.to_numpy()))
    spelled = coded.dictionary
    blank, stop = pc.index(spelled, blank).as_py(), pc.index(spelled, stop).as_py()
    # Word id 0 ends a piece of text; a word of two languages has two ids.
    keys = np.where(codes == stop, 0, spoken * len(spelled) + codes + 1)[codes != blank]
    first = np.sort(keys)
    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    counts = np.diff(np.append(starts, len(first)))
    known = first[starts] > 0
    starts, counts, distinct = starts[known], counts[known], first[starts][known] - 1
    if not len(distinct):
        return None
    # Rows of one word lead to rows in ascending order, so the differences are small.
    following = pack(np.diff(following_rows(_ranks(keys)), prepend=np.int32(0)))
    lang = distinct // len(spelled)
    totals = np.bincount(lang, counts, len(languages.dictionary)).astype(np.int64)
    columns = {
        "following": pa.array([following], pa.binary()),
        "langs": one_list(languages.dictionary.take(pa.array(lang)).cast(pa.string())),
        "words": one_list(spelled.take(pa.array(distinct % len(spelled))).cast(pa.string())),
        "row": pa.array([pack(starts.astype(np.int32))], pa.binary()),
        "n": pa.array([pack(counts.astype(np.int32))], pa.binary()),
        "totals": one_list(pa.StructArray.from_arrays([languages.dictionary.cast(pa.string()), pa.array(totals)], ["lang", "n"])),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def deal_words(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal the words of each shard out to buckets by spelling and language, each bucket's share in one row."""
    for batch in batches:
        for i in range(batch.num_rows):
            langs, words = batch.column("langs")[i].values, batch.column("words")[i].values
            hashes = [hash_array(values.to_numpy(zero_copy_only=False)) for values in (langs, words)]
            groups = ((hashes[0] * np.uint64(MIX) ^ hashes[1]) >> np.uint64(33)).astype(np.int64) % buckets
            used, shares = pack_shares(groups, {name: unpack([batch.column(name)[i].as_py()], "<i4") for name in ("row", "n")})
            order = pa.array(np.argsort(groups, kind="stable"))
            offsets = pa.array(np.searchsorted(np.sort(groups), np.append(used, buckets)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(np.full(len(used), batch.column("shard")[i].as_py(), np.int64)),
                 *(pa.ListArray.from_arrays(offsets, values.take(order)) for values in (langs, words)), *shares.values()],
                ["bucket", "at", "langs", "words", "row", "n"])


def extend_shard(phrases: pa.Table, index: pa.Table, buckets: int) -> pa.Table:
    """Extend a shard's frequent phrases (``row``, ``n``, ``id``) by one word.

    Each phrase found is named by the two it consists of: ``head`` lacks its
    last word and ``tail`` its first.  The phrases are dealt out to buckets by
    name, each bucket's share in one row.
    """
    following = np.cumsum(unpack(index.column("following").to_pylist(), "<i4"), dtype=np.int32)
    row, n, names = (unpack(phrases.column(name).to_pylist(), kind)
                     for name, kind in (("row", "<i4"), ("n", "<i4"), ("id", "<i8")))
    own = np.full(len(following), -1, np.int32)
    own[take_runs(np.arange(len(own), dtype=np.int32), row, n)] = np.repeat(np.arange(len(row), dtype=np.int32), n)
    after = own[following]
    rows = np.flatnonzero((own >= 0) & (after >= 0)).astype(np.int32)
    head, tail = own[rows], after[rows]
    starts = np.flatnonzero((np.diff(head, prepend=-1) != 0) | (np.diff(tail, prepend=-1) != 0))
    n = np.diff(np.append(starts, len(rows))).astype(np.int32)
    head, tail = names[head[starts]], names[tail[starts]]
    used, shares = pack_shares(((head * MIX ^ tail) * MIX >> 33) % buckets,
                               {"row": rows[starts], "n": n, "head": head, "tail": tail})
    return pa.table({"bucket": pa.array(used, pa.int64()),
                     "at": pa.array(np.full(len(used), index.column("at")[0].as_py(), np.int64)), **shares})


def keep_frequent(parts: pa.Table, names: list[np.ndarray], fewest: int) -> tuple[pa.Table, np.ndarray, dict[str, np.ndarray]]:
    """What one bucket's phrases, named by ``names``, come to in all shards together.

    Those in at least ``fewest`` places get an ``id``.  Returns their places, in
    one row for each shard; where each of them first stands in the bucket; and
    their ids and numbers of places ``a``.
    """
    row, n = (unpack(parts.column(name).to_pylist(), "<i4") for name in ("row", "n"))
    shard = np.repeat(parts.column("at").to_numpy(), pc.binary_length(parts.column("row")).to_numpy() // 4)
    order = np.lexsort(names)
    starts = np.flatnonzero(np.any([np.diff(name[order], prepend=-1) != 0 for name in names], axis=0))
    totals = np.add.reduceat(n[order], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    enough = totals >= fewest
    ids = ((parts.column("bucket")[0].as_py() << 32) + np.cumsum(enough) - 1)[enough]
    sizes = np.diff(np.append(starts, len(order)))
    kept = order[np.repeat(enough, sizes)]
    used, places = pack_shares(shard[kept], {"row": row[kept], "n": n[kept], "id": np.repeat(ids, sizes[enough])})
    return pa.table({"shard": pa.array(used, pa.int64()), **places}), order[starts[enough]], {"id": ids, "a": totals[enough]}


def with_phrases(places: pa.Table, phrases: dict[str, pa.Array | np.ndarray]) -> pa.Table:
    """Places of phrases, and in a row without a shard the phrases themselves."""
    listed = one_list(pa.StructArray.from_arrays([pa.array(values) for values in phrases.values()], list(phrases)))
    last = {name: pa.nulls(1, places.schema.field(name).type) for name in places.column_names}
    return pa.concat_tables([places.append_column("phrases", pa.nulls(len(places), listed.type)),
                             pa.table({**last, "phrases": listed})])


def frequent_places(parts: pa.Table, fewest: int) -> pa.Table:
    """One bucket's frequent phrases of two or more words."""
    head, tail = (unpack(parts.column(name).to_pylist(), "<i8") for name in ("head", "tail"))
    places, first, found = keep_frequent(parts, [tail, head], fewest)
    return with_phrases(places, {"id": found["id"], "head": head[first], "tail": tail[first], "a": found["a"]})


def frequent_words(parts: pa.Table, fewest: int) -> pa.Table:
    """One bucket's frequent words."""
    langs, words = (pc.list_flatten(parts.column(name)).combine_chunks() for name in ("langs", "words"))
    codes = [values.dictionary_encode().indices.to_numpy() for values in (langs, words)]
    places, first, found = keep_frequent(parts, codes, fewest)
    return with_phrases(places, {"id": found["id"], "lang": langs.take(pa.array(first)), "phrase": words.take(pa.array(first)),
                                 "a": found["a"]})


def frequent_phrases(docs: DataFrame, fewest: int = FEWEST_PLACES) -> tuple[DataFrame, list[DataFrame]]:
    """Words for each ``lang``, and the phrases of 1, 2, ... ``LONGEST`` words in at least ``fewest`` places.

    Columns of each table of phrases: ``id``, ``head`` and ``tail`` (ids one word shorter), ``lang``,
    ``phrase``, ``a`` (places), and ``heads`` and ``tails``: the places of its
    first and last 1, 2, ... words.
    """
    texts = docs.select(docs["lang"].alias("lang"), docs["text"].alias("text"))
    indexed = stored(map_chunks(texts, index_shard, INDEX, SHARD_BYTES)
                     .withColumn("shard", F.monotonically_increasing_id()), "phrase-index")
    # A column of its own, as the two sides that meet below both come from this table.
    # As many buckets as shards, so that a bucket is about as large as what one shard finds.
    buckets = max(1, indexed.count())
    dealt = indexed.select("shard", "langs", "words", "row", "n").mapInArrow(lambda rows: deal_words(rows, buckets), WORDS)
    placed = stored(dealt.groupBy("bucket").applyInArrow(lambda parts: frequent_words(parts, fewest), WORD_PLACES), "word-places")
    none, nobody = F.array().cast("array<bigint>"), F.lit(None).cast("long")
    found = placed.select(F.inline("phrases")).select(
        "id", nobody.alias("head"), nobody.alias("tail"), "lang", "phrase", "a", none.alias("heads"), none.alias("tails"))
    levels = [found]
    places = placed.where("shard is not null").select("shard", "row", "n", "id")
    # A column of its own, as the two sides that meet below both come from this table.
    index = indexed.select(F.col("shard").alias("at"), "following")
    for length in range(2, LONGEST + 1):
        shares = places.groupBy("shard").cogroup(index.groupBy("at")).applyInArrow(
            lambda phrases, own: extend_shard(phrases, own, buckets), SHARES)
        grown = stored(shares.groupBy("bucket").applyInArrow(lambda parts: frequent_places(parts, fewest), PLACES),
                       f"phrase-places-{length}")
        head = found.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("start"),
                            F.array_append("heads", F.col("a")).alias("heads"))
        tail = found.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("end"),
                            F.array_append("tails", F.col("a")).alias("tails"))
        found = stored(grown.select(F.inline("phrases")).join(head, "head").join(tail, "tail").select(
            "id", "head", "tail", "lang",
            F.concat_ws(" ", "start", "end").alias("phrase"), "a", "heads", "tails"), f"phrases-{length}")
        levels.append(found)
        places = grown.where("shard is not null").select("shard", "row", "n", "id")
    return indexed.select(F.inline("totals")).groupBy("lang").agg(F.sum("n").alias("n")), levels


def weakest_cut(length: int) -> Column:
    """The cut of a phrase of ``length`` words whose parts expect it most: ``score``, ``k``, ``l`` and ``r``.

    The score is how many times as often the phrase occurs as its two parts
    would meet by chance, in thousandths.  Of equal scores the shortest first
    part counts.
    """
    def cut(k: int) -> Column:
        return F.struct(
            F.expr(f"(cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0))) div "
                   f"(cast(heads[{k - 1}] as decimal(19, 0)) * cast(tails[{length - k - 1}] as decimal(19, 0)))")
            .alias("score"), F.lit(k).alias("k"), F.get("heads", F.lit(k - 1)).alias("l"),
            F.get("tails", F.lit(length - k - 1)).alias("r"))

    return F.array_min(F.array(*(cut(k) for k in range(1, length))))


def collocations(docs: DataFrame, top: int = TOP, fewest: int = FEWEST_PLACES) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words in each language, by how much they exceed chance.

    Letters A to Z count as lower case.  Phrases never span punctuation, line
    breaks or documents.  A phrase that always stands inside the same longer
    one is left out.  Columns: ``lang`` (``und`` where null), ``rank`` from 1,
    ``phrase``, ``a``, ``l`` and ``r`` (places of the phrase and of the two
    parts of its weakest cut), ``n`` (words of the language), ``score``.

    Null and empty texts have no words; repeated rows count each time; no
    documents, or no phrase frequent enough, give no rows.
    """
    totals, levels = frequent_phrases(docs, fewest)
    scored = []
    for length in range(2, LONGEST + 1):
        phrases = levels[length - 1]
        if length < LONGEST:
            # What holds a phrase is at least one word longer, and no longer one is more frequent than that.
            longer = levels[length].select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("held"))
            phrases = phrases.join(longer.groupBy("id").agg(F.max("held").alias("held")), "id", "left").where(
                F.coalesce("held", F.lit(0)) < F.col("a"))
        scored.append(phrases.join(totals, "lang").select(
            "lang", "phrase", "a", "n", weakest_cut(length).alias("cut")))
    found = scored[0]
    for more in scored[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of all documents, for each language."""
    return collocations(read_table(spark, root, "documents"))
