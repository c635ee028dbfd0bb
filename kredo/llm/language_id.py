"""Language identification with string kernels.

Two texts are alike if they share many short runs of letters: the kernel counts the
runs of one to three letters that are present in both, over the root of how many each
has. A Nystroem map describes a text by its kernel with a few landmark texts, and one
ridge regression per language tells that language from the rest. Long texts are read in
pieces of equal length, whose results are averaged, so every letter of a text counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kredo.llm.letters import buckets, grams, letters
from kredo.llm.toxicity import held_out
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

LONGEST_RUN = 3
BITS = 13
PIECE = 2000
UNKNOWN = "und"


def present_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece of the texts, which runs of letters it has.

    Returns the presence rows, scaled to length 1, the text each piece is from and how
    many letters and spaces it has. A text without letters has no piece.
    """
    codes = [letters(text) for text in texts]
    pieces = [max(1, round(len(c) / PIECE)) if len(c) > 2 else 0 for c in codes]
    rows = np.zeros((sum(pieces), 1 << BITS), np.float32)
    sizes, first = np.zeros(len(rows)), 0
    for c, n in zip(codes, pieces):
        if n:
            piece = first + np.arange(len(c)) * n // len(c)
            sizes[first:first + n] = np.bincount(piece - first, minlength=n)
            for length in range(1, LONGEST_RUN + 1):
                rows[piece[length - 1:], buckets(grams(c, length), BITS)] = 1
            first += n
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows, np.repeat(np.arange(len(texts)), pieces), sizes


@dataclass
class LanguageModel:
    """Landmark texts, by presence rows, and each language's weights on the kernel with them."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and a score from 0 to 1.

        A text without letters, or any text if no language was learned, is ``und`` with score 0.
        """
        rows, of, sizes = present_runs(texts)
        votes = np.zeros((len(texts), max(1, len(self.languages))))
        if self.languages:
            np.add.at(votes, of, (rows @ self.landmarks.T) @ self.weights * sizes[:, None])
        total = np.bincount(of, sizes, len(texts))
        known = (total > 0) & bool(self.languages)
        best = votes.argmax(axis=1)
        mean = votes[np.arange(len(texts)), best] / np.maximum(total, 1)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
        return names, np.where(known, np.clip((mean + 1) / 2, 0, 1), 0.0)


def fit(texts: list[str], languages: list[str], n_landmarks: int = 160, ridge: float = 1e-2) -> LanguageModel:
    """Learn to tell languages apart from labelled texts; the order of the texts doesn't matter."""
    order = sorted(range(len(texts)), key=lambda i: (languages[i], texts[i]))
    rows, of, _ = present_runs([texts[i] for i in order])
    names = sorted({languages[order[i]] for i in of})
    if not names:
        return LanguageModel([], rows, np.zeros((0, 0)))
    label = np.array([names.index(languages[order[i]]) for i in of])
    rng = np.random.default_rng(0)
    each = max(1, n_landmarks // len(names))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(label == k))[:each] for k in range(len(names))])
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    to_features = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = (rows @ landmarks.T) @ to_features
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (1 / np.bincount(label))[label][:, None] * len(label) / len(names)
    inner = features.T @ (features * balance) + ridge * len(label) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(inner, features.T @ (target * balance))
    return LanguageModel(names, landmarks, weights.astype(np.float32))


def training_texts(docs: DataFrame, per_language: int, longest: int) -> DataFrame:
    """At most ``per_language`` texts of each known language, chosen by a hash of their ids."""
    rank = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest)).select("doc_id", "lang")
    chosen = known.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language)
    return docs.select("doc_id", "text").join(store(chosen.drop("rank"), "language_sample"), "doc_id")


def learn_languages(docs: DataFrame, per_language: int = 150, longest: int = 50_000) -> LanguageModel:
    """Fit on a sample of ``docs`` with a known ``lang``: so many texts a language, of up to ``longest`` characters."""
    sample = training_texts(docs, per_language, longest).toPandas()
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", at_once: int = 256) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` as last columns; only the column ``text`` is read.

    Null texts and texts without letters are ``und``. Columns of ``docs`` with one of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                names, scores = shared.value.predict(batch.column(text).to_pylist())
                kept = [name for name in batch.schema.names if name not in ("lang_pred", "score")]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name) for name in kept], pa.array(names, pa.string()), pa.array(scores)],
                    [*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every stored document, learned from a sample outside the held-out quarter of ids."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
