"""Text quality by pairwise ranking (Bradley-Terry).

A good and a bad text form a preference pair.  The model gives each text a
worth, linear in features of its writing, and is fitted so that the logistic
of the difference in worth predicts the preferred one.  A quantile of the
training worths then says where acceptable text begins.

Every labelled text takes part, in pairs with every text of the other label.
Those pairs are never formed: texts of almost equal worth count together, so a
step of the fit needs one pass over the texts and a table of sums per worth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.documents import id_and_text, map_chunks, read_table, stored, text_chunks

# Texts whose worths differ by less count together in a step of the fit, at their mean.
WORTH_STEP = 1 / 32
# Scores from here on count as acceptable.
ACCEPTED_SCORE = 0.3

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(text: str) -> list[float]:
    """How a text is written: shares of character classes, word lengths, repetition, line lengths.

    Nothing depends on the language, or on where the text comes from.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    size = max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    marks = counts[np.frombuffer(PUNCTUATION, np.uint8)]
    usual = counts[[33, 39, 44, 45, 46, 63]].sum()
    lines = text.count("\n") + 1
    return [
        upper / size, lower / size, counts[48:58].sum() / size, counts[128:].sum() / size,
        counts[:32].sum() / size, usual / size, (marks.sum() - usual) / size, np.sqrt(marks.max() / size),
        upper / (1 + upper + lower), len(set(words)) / n, np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.log1p(len(words)), np.log1p(size / n), np.log1p(n / lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Standardised linear worth, turned into a score that passes 0.3 at the cut-off."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cutoff: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def scores(self, features: np.ndarray) -> np.ndarray:
        worth = self.standard(features) @ self.weights - self.cutoff
        return 1 / (1 + (1 / ACCEPTED_SCORE - 1) * np.exp(-np.clip(worth, -500, 500)))


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("features").to_pylist(), float).reshape(batch.num_rows, -1)


def worth_sums(measured: DataFrame, model: QualityModel) -> dict[bool, np.ndarray]:
    """Per label, a row for each step of worth: how many texts, the sum of their standard features, and of the products."""
    width = len(model.mean)
    left, right = np.triu_indices(width)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            standard = model.standard(_features(batch))
            step = np.floor(standard @ model.weights / WORTH_STEP).astype(np.int64)
            good = batch.column("good").to_numpy()
            order = np.lexsort((step, good))
            step, good, standard = step[order], good[order], standard[order]
            first = np.flatnonzero(np.r_[True, (np.diff(step) != 0) | (np.diff(good) != 0)])
            terms = np.hstack([np.ones((len(step), 1)), standard, standard[:, left] * standard[:, right]])
            sums = np.add.reduceat(terms, first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(good[first]), pa.array(step[first]), pa.array(list(sums), pa.list_(pa.float64()))],
                ["good", "step", "sums"])

    parts = measured.select("features", "good").mapInArrow(add_up, "good long, step long, sums array<double>")
    sums = parts.groupBy("good", "step").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    rows = sums.select("good", "step", vector_to_array("sums").alias("sums")).orderBy("good", "step").collect()
    return {label: np.array([r.sums for r in rows if r.good == label]).reshape(-1, 1 + width + len(left))
            for label in (False, True)}


def newton_step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The next change of the weights (with a small ridge), from the ``worth_sums`` of both labels."""
    width = len(weights)
    n, m = good[:, 0], bad[:, 0]
    x, y = good[:, 1:1 + width], bad[:, 1:1 + width]
    pairs = n.sum() * m.sum()
    lead = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    wrong = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
    unsure = wrong * (1 - wrong)
    gradient = ((wrong @ m) @ x - (n @ wrong) @ y) / pairs - 1e-3 * weights
    products = np.zeros((width, width))
    products[np.triu_indices(width)] = (unsure @ m) @ good[:, 1 + width:] + (n @ unsure) @ bad[:, 1 + width:]
    products = products + products.T - np.diag(np.diag(products))
    mixed = x.T @ unsure @ y
    return np.linalg.solve((products - mixed - mixed.T) / pairs + 1e-3 * np.eye(width), gradient)


def fit_preferences(measured: DataFrame) -> QualityModel:
    """Fit worths to all pairs of a good and a bad text; ``measured`` has ``features`` and ``good`` (0 or 1).

    The cut-off is the quantile of the training worths that leaves as many
    texts below it as are labelled bad.  With one label only, or none, every
    text gets the same score, above the threshold unless all are bad.
    """
    width = len(text_features(""))
    values = [F.col("features")[i] for i in range(width)]
    row = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("good"), F.lit(0)), *[F.avg(v) for v in values],
                       *[F.stddev_pop(v) for v in values]).first()
    texts, n_good = row[0], row[1]
    if n_good in (0, texts):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if texts and not n_good else -1.0)
    model = QualityModel(np.array(row[2:2 + width]), np.array(row[2 + width:]) + 1e-6, np.zeros(width), 0.0)
    for _ in range(30):  # Newton's method
        sums = worth_sums(measured, model)
        step = newton_step(sums[True], sums[False], model.weights)
        model = replace(model, weights=model.weights + step)
        if np.abs(step).max() < 1e-3:
            break

    def worths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(model.standard(_features(batch)) @ model.weights)], ["worth"])

    worth = measured.select("features").mapInArrow(worths, "worth double")
    # The worth at the rank of the last bad text, were they in order; right to one text in 100,000.
    below = worth.agg(F.percentile_approx("worth", (texts - n_good - 0.5) / texts, 100_000)).first()[0]
    above = worth.where(F.col("worth") > below).agg(F.min("worth")).first()[0]
    return replace(model, cutoff=below if above is None else (below + above) / 2)


def held_out() -> F.Column:
    """One document in five, by a checksum of its id, takes no part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled document that is not held out."""
    marked = (labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].alias("good"))
              .where(F.col("good").isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("good").cast("long").alias("good")))

    def measure(chunk: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_features(text) for text in chunk.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "features"])

    # Texts are measured before the join, so that none of them is shuffled.
    texts = id_and_text(docs).where(~held_out())
    measured = map_chunks(texts, measure, "doc_id long, features array<double>").join(marked, "doc_id")
    return fit_preferences(stored(measured.select("features", "good"), "quality"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) of every whole text; null counts as empty."""

    def score(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features = np.array([text_features(text) for text in chunk.column("text").to_pylist()])
        scores = model.scores(features)
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(scores), pa.array((scores >= ACCEPTED_SCORE).astype(np.int32))],
            ["doc_id", "score", "predicted"])

    return map_chunks(id_and_text(docs), score, "doc_id long, score double, predicted int")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labels and score every document."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, train(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def keep_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.3 or more, with all their columns."""

    def accepted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                features = np.array([text_features(text or "") for text in chunk.column("text").to_pylist()])
                yield chunk.filter(pa.array(model.scores(features) >= ACCEPTED_SCORE))

    return docs.mapInArrow(accepted, docs.schema)
