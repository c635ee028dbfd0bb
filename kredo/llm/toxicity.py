"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learned from toxic texts, one from ordinary texts. Both predict a letter
from the ones before it, so an insult is known in all its inflected forms, and both fall back on
the same continuation counts where an expression is rare. A text is scored by how much
more likely the toxic model finds it, per letter, both over the whole text and over its most
suspicious stretch; a text is toxic if any part of it is. The continuation counts cover the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kredo.llm.letters import SPACE, buckets, grams, letters
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

ORDER = 5
BITS = 21
DISCOUNT = 1.5
STRETCHES = (6, 12, 48)
EVIDENCE = len(STRETCHES) + 2


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the two models and the weights that turn them into a score.

    ``ratio`` has the ratio of every known run of ``ORDER`` letters, by bucket, and
    ``context_ratio`` what remains of it for an unknown letter after a known context.
    """

    ratio: np.ndarray
    context_ratio: np.ndarray
    weights: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        """Length-normalised log-likelihood ratios of a text: overall and in its worst stretches.

        The last number is the log of the length: the worst of many stretches looks bad by chance.
        """
        codes = letters(text)
        if len(codes) < ORDER:
            return np.zeros(EVIDENCE)
        found = self.ratio[buckets(grams(codes, ORDER), BITS)]
        context = self.context_ratio[buckets(grams(codes[:-1], ORDER - 1), BITS)]
        total = np.concatenate(([0.0], np.cumsum(np.where(np.isnan(found), context, found), dtype=np.float64)))
        n = len(total) - 1
        worst = [(total[min(n, size):] - total[:n + 1 - min(n, size)]).max() / size for size in STRETCHES]
        return np.array([total[-1] / n, *worst, np.log(n)])

    def score(self, text: str | None) -> float:
        """Between 0 and 1; from 0.5 on the text is more likely toxic than not."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + self.evidence(text) @ self.weights[1:], -30, 30))))


@dataclass
class Backoff:
    """Continuation counts that both models share, by bucket: of how many distinct contexts letters follow.

    ``follows`` is for the last ``ORDER - 1`` letters of an expression, ``after`` and
    ``freed`` for those without the very last, and ``ends`` for the very last alone.
    """

    follows: np.ndarray
    after: np.ndarray
    freed: np.ndarray
    ends: np.ndarray


def _runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts, and where a run of ORDER letters starts that lies within one text."""
    codes = np.concatenate([letters(text) for text in texts] + [np.full(ORDER, SPACE, np.uint64)])
    between = (codes[:-1] == SPACE) & (codes[1:] == SPACE)
    return codes, np.flatnonzero(~np.lib.stride_tricks.sliding_window_view(between, ORDER - 1).any(axis=1))


def _count(texts: list[str], at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ORDER letters, as rows of letters, and how often each occurs."""
    rows, counts = [np.zeros((0, ORDER), np.uint32)], [np.zeros(0)]
    for start in range(0, len(texts), at_once):
        codes, runs = _runs(texts[start:start + at_once])
        _, first, count = np.unique(grams(codes, ORDER)[runs], return_index=True, return_counts=True)
        rows.append(np.lib.stride_tricks.sliding_window_view(codes.astype(np.uint32), ORDER)[runs[first]])
        counts.append(count)
    rows = np.concatenate(rows)
    _, first, same = np.unique(_row_grams(rows), return_index=True, return_inverse=True)
    return rows[first], np.bincount(same, np.concatenate(counts))


def _row_grams(rows: np.ndarray) -> np.ndarray:
    return grams(rows.astype(np.uint64).T, rows.shape[1])[0]


def _row_buckets(rows: np.ndarray) -> np.ndarray:
    return buckets(_row_grams(rows), BITS)


def expressions(texts: list[str | None]) -> list[np.ndarray]:
    """Each distinct run of ORDER letters once: the numbers of the run and of its end, and two buckets.

    The end is the run without its first letter. The buckets are those of the end without
    the last letter, and of the last letter.
    """
    codes, runs = _runs(texts)
    number, first = np.unique(grams(codes, ORDER)[runs], return_index=True)
    start = runs[first] + 1
    return [number.view(np.int64), grams(codes, ORDER - 1)[start].view(np.int64),
            buckets(grams(codes, ORDER - 2)[start], BITS), buckets(grams(codes, 1)[start + ORDER - 2], BITS)]


def backoff_of(texts: list[str]) -> Backoff:
    """Continuation counts of a few texts."""
    _, end, context, last = expressions(texts)
    end, first, n = np.unique(end, return_index=True, return_counts=True)
    total = lambda place, weights: np.bincount(place, weights, 1 << BITS)
    return Backoff(total(buckets(end.view(np.uint64), BITS), n), total(context[first], n),
                   total(context[first], np.minimum(n, DISCOUNT)), total(last[first], n))


def corpus_backoff(docs: DataFrame, letters_at_once: int = 4_000_000) -> Backoff:
    """Continuation counts of all texts of ``docs``, whole, labelled or not.

    Tasks list the distinct expressions of some texts at a time; Spark removes repeats and
    adds up. The driver gets sums for ``2 ** BITS`` buckets of each kind, however many texts there are.
    """
    names = ["number", "end", "context", "last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size = [], 0
            for i, value in enumerate(batch.column(0), 1):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= letters_at_once or i == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in expressions(texts)], names)
                    texts, size = [], 0

    found = docs.select("text").mapInArrow(run, "number long, end long, context long, last long").distinct()
    ends = found.groupBy("end", "context", "last").agg(F.count("*").alias("n"))
    place = F.shiftrightunsigned("end", 64 - BITS)
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), column.alias("place"))
                      for kind, column in enumerate((place, F.col("context"), F.col("last")))])
    sums = (ends.select("n", F.explode(kinds).alias("at")).groupBy("at.kind", "at.place")
            .agg(F.sum("n").cast("double").alias("n"), F.sum(F.least("n", F.lit(DISCOUNT))).alias("freed")).toArrow())
    kind, at, n, freed = (sums.column(i).to_numpy() for i in range(4))
    total = lambda of, weights: np.bincount(at[kind == of], weights[kind == of], 1 << BITS)
    return Backoff(total(0, n), total(1, n), total(1, freed), total(2, n))


def _shared_probability(rows: np.ndarray, backoff: Backoff) -> np.ndarray:
    """Kneser-Ney probability of each row's last letter after one letter less of context.

    It rests on the number of distinct contexts an expression follows anywhere, and falls
    back on the same for single letters.
    """
    end, context, last = _row_buckets(rows[:, 1:]), _row_buckets(rows[:, 1:-1]), _row_buckets(rows[:, -1:])
    single = backoff.ends[last] / backoff.ends.sum()
    return (np.maximum(backoff.follows[end] - DISCOUNT, 0) + backoff.freed[context] * single) / backoff.after[context]


def language_models(toxic: list[str], ordinary: list[str], backoff: Backoff) -> tuple[np.ndarray, np.ndarray]:
    """The tables ``ratio`` and ``context_ratio`` of a :class:`ToxicityModel`."""
    counted = [_count(ordinary), _count(toxic)]
    rows = np.concatenate([rows for rows, _ in counted])
    every = rows[np.unique(_row_buckets(rows), return_index=True)[1]]
    shared = _shared_probability(every, backoff)
    place, context = _row_buckets(every), _row_buckets(every[:, :-1])
    log_p, log_rest = [], []
    for rows, count in counted:
        seen = np.bincount(_row_buckets(rows), count, 1 << BITS)
        after = np.bincount(_row_buckets(rows[:, :-1]), count, 1 << BITS)
        freed = np.bincount(_row_buckets(rows[:, :-1]), np.minimum(count, DISCOUNT), 1 << BITS)
        rest = np.where(after > 0, freed / np.maximum(after, 1), 1.0)
        known = np.maximum(seen[place] - DISCOUNT, 0) / np.maximum(after[context], 1)
        log_p.append(np.log(known + rest[context] * shared))
        log_rest.append(np.log(rest))
    ratio = np.full(1 << BITS, np.nan, np.float32)
    ratio[place] = log_p[1] - log_p[0]
    return ratio, (log_rest[1] - log_rest[0]).astype(np.float32)


def _fit_weights(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def fit(texts: list[str], toxic: list[int], backoff: Backoff | None = None) -> ToxicityModel:
    """Learn from labelled texts: every fifth sets the weights, the others the language models.

    ``backoff`` has the counts of a corpus that holds these texts; without it they are taken from the texts.
    Without texts of both classes to learn from, no text is called toxic.
    """
    labels = np.array(toxic, dtype=np.int64)
    aside = np.zeros(len(labels), bool)
    for value in (0, 1):
        aside[np.flatnonzero(labels == value)[::5]] = True
    parts = [[text for text, label, late in zip(texts, toxic, aside) if label == value and not late]
             for value in (1, 0)]
    if not all(parts):
        nothing = np.zeros(1 << BITS, np.float32)
        return ToxicityModel(nothing, nothing, np.array([-30.0] + [0.0] * EVIDENCE))
    model = ToxicityModel(*language_models(*parts, backoff or backoff_of(texts)), np.zeros(1 + EVIDENCE))
    evidence = np.array([model.evidence(text) for text, late in zip(texts, aside) if late])
    model.weights = _fit_weights(evidence, labels[aside])
    return model


def held_out(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, per_class: dict[int, int], longest: int) -> DataFrame:
    """A bounded sample of labelled texts: so many of each class, those with the smallest hashes of their ids.

    Only hashes below a bound are ranked. It comes from the size of the class and leaves about
    a fifth more texts than wanted, so no task ranks a whole class.
    """
    number = F.xxhash64("doc_id")
    rank = Window.partitionBy("toxic").orderBy(number, "doc_id")
    most = F.element_at(F.create_map(*[F.lit(x) for pair in per_class.items() for x in pair]), F.col("toxic"))
    lengths = docs.select("doc_id", F.length("text").alias("n")).where(F.col("n") <= longest)
    usable = store(labels.where(F.col("toxic").isin(*per_class)).select("doc_id", "toxic").join(lengths, "doc_id"), "labelled_lengths")
    sizes = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    bounds = {value: min(2**63 - 1, int(2**64 * (1.2 * per_class[value] + 100) / size) - 2**63) for value, size in sizes.items()}
    low = reduce(or_, [(F.col("toxic") == value) & (number <= bound) for value, bound in bounds.items()], F.lit(False))
    chosen = (usable.where(low).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= max(per_class.values()))
              .where(F.col("rank") <= most).select("doc_id", "toxic"))
    return docs.select("doc_id", "text").join(store(chosen, "toxicity_sample"), "doc_id")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; only the text is judged.

    Null and empty texts and those shorter than an expression are scored by the
    evidence of a text that says nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, sf_dir: str, toxic_texts: int = 2000, ordinary_texts: int = 4000,
                    longest: int = 50_000) -> DataFrame:
    """Toxicity of every stored document, learned from a sample of the labelled ones.

    The counts that smooth rare expressions come from all documents. The sample has at most ``toxic_texts`` and ``ordinary_texts`` texts of up to
    ``longest`` characters, none of them from the fifth of all ids that is held out.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 5, 0))
    sample = training_texts(docs, labels, {1: toxic_texts, 0: ordinary_texts}, longest).toPandas()
    sample = sample.sort_values(["toxic", "doc_id"])
    model = fit(sample["text"].tolist(), sample["toxic"].tolist(), corpus_backoff(docs))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
