"""Mix sources to target weights by repeating documents.

Each source gets a share of all words by its weight; a source too small for its
share is repeated at most ``cap`` times and the rest of its share goes to the others.
A document is then taken ``floor(rate)`` times, where the rate is its source's target
over its source's size, and once more if a seeded draw falls below the fraction. A source's few
very long documents are decided first, so that none of them carries it far from its target. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kredo.sources.sinks import store
from kredo.sources.tables import read_table

STEPS = 1 << 14
LONG_SHARE = 256  # a document is long if it holds more than this part of its source


def word_count(text: str) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _number(doc_id: str, seed: int) -> Column:
    """Seeded number of a document, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(doc_id))


def _draw(doc_id: str, seed: int) -> Column:
    """Seeded draw of a document, uniform over ``STEPS`` steps."""
    return F.pmod(_number(doc_id, seed), F.lit(STEPS))


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))


def source_targets(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """Share out all words by weight, none above ``cap`` times its source's size.

    ``sources`` has one row ``(source, source_size, weight)`` per source. Sources are
    ordered by how soon they reach their cap; the first that stays below it fixes the
    words per unit of weight for all the others. Without any words all targets are 0.
    """
    full = F.lit(cap) * F.col("source_size") / F.col("weight")
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_weight = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                  / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = (sources.withColumn("full", full).withColumn("limit", F.lit(cap) * F.col("source_size"))
              .withColumn("per_weight", per_weight))
    level = F.min_by(F.when(F.col("per_weight") <= F.col("full"), F.col("per_weight")),
                     F.when(F.col("per_weight") <= F.col("full"), F.struct("full", F.col("source").isNull(), "source"))
                     ).over(everything)
    return ranked.withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select(
        "source", "source_size", "target")


def _decide_long(documents: Column, wanted: Column, share: Column, others: Column) -> Column:
    """Which of a source's long ``documents`` are taken once more, as numbers ``taken`` and ``left``, and their ``words``.

    One is taken if that keeps the words taken so far nearest to their ``share`` of those seen.
    It is left if it would exceed ``wanted``, and taken if the rest could not reach ``wanted``
    without it; if both hold, the smaller error decides.
    """
    none = F.array().cast("array<long>")
    start = F.struct(none.alias("taken"), none.alias("left"), F.lit(0.0).alias("words"), F.lit(0.0).alias("seen"),
                     (others + F.aggregate(documents, F.lit(0).cast("long"), lambda total, doc: total + doc.size)).cast("double").alias("rest"))

    def decide(state: Column, doc: Column) -> Column:
        rest, seen = state.rest - doc.size, state.seen + doc.size
        above, short = state.words + doc.size - wanted, wanted - state.words - rest
        take = F.when((above > 0) | (short > 0), above < short).otherwise(state.words + doc.size / 2 <= share * seen)
        one = F.array(doc.number)
        return F.struct(F.when(take, F.concat(state.taken, one)).otherwise(state.taken).alias("taken"),
                        F.when(take, state.left).otherwise(F.concat(state.left, one)).alias("left"),
                        (state.words + F.when(take, doc.size).otherwise(0)).alias("words"), seen.alias("seen"), rest.alias("rest"))

    return F.aggregate(documents, start, decide)


def repetition_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per source, how often its documents are taken.

    Adds to ``targets`` the whole repetitions ``whole``, the numbers of long documents that are
    ``taken`` once more or ``left``, and ``below``: any other document whose draw is smaller is
    taken once more. The chance of that is the fraction of the rate, counted in words, that the
    long documents leave over.
    """
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(rate)).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size")).withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    sized = sizes.join(plan.select("of", "source_size"), same).withColumn(
        "long", F.col("size") * LONG_SHARE > F.col("source_size"))
    long = sized.where("long").groupBy("of", _number("doc_id", seed).alias("number")).agg(F.sum("size").alias("size"))
    lists = long.groupBy("of").agg(F.sum("size").alias("long_words"), F.sort_array(F.collect_list(F.struct("number", "size"))).alias("documents"))
    decision = _decide_long(F.col("documents"), F.col("wanted"), F.try_divide("wanted", "source_size"),
                            F.col("source_size") - F.col("long_words"))
    decided = lists.join(plan.withColumnRenamed("of", "source"), same).select("of", decision.alias("long"))
    nothing = F.array().cast("array<long>")
    decided = store(plan.join(decided.withColumnRenamed("of", "source"), same, "left").select(
        *plan.columns, F.coalesce("long.taken", nothing).alias("taken"), F.coalesce("long.left", nothing).alias("left"),
        (F.col("wanted") - F.coalesce("long.words", F.lit(0.0))).alias("open")), "long_documents")
    steps = sized.where("not long").groupBy("source", _draw("doc_id", seed).alias("step")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source").orderBy("step")
    reached = steps.withColumn("words", F.sum("size").over(upto)).join(decided.select("of", "open"), same)
    fits = F.col("words") - F.col("open") <= F.least(F.col("size") / 2, F.col("open"))
    below = reached.where(fits).groupBy("source").agg((F.max("step") + 1).alias("below"))
    return decided.join(below, same, "left").select(
        F.col("of").alias("source"), "source_size", "target", F.col("whole").cast("int").alias("whole"), "taken", "left",
        F.coalesce("below", F.lit(0)).alias("below"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Word counts per document ``(doc_id, source, size)`` and the repetition plan per source."""
    sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")), "document_sizes")
    targets = store(source_targets(cyclic_weights(sizes, weights), cap), "source_targets")
    return sizes, store(repetition_plan(sizes, targets, seed), "repetition_plan")


def copies(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add to rows with ``doc_id`` and ``source`` their source's plan and ``copies``."""
    by_source = plan.withColumnRenamed("source", "of")
    number = _number("doc_id", seed)
    again = F.array_contains("taken", number) | ~F.array_contains("left", number) & (_draw("doc_id", seed) < F.col("below"))
    return rows.join(by_source, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "copies", F.col("whole") + again.cast("int")).drop("of", "whole", "below", "taken", "left")


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the plan takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its columns are returned
    unchanged. Null is a source of its own, null texts have no words, and rows with
    equal ids in one source share a draw. An empty table gives an empty mix.
    """
    _, plan = plan_mix(docs, weights, cap, seed)
    keyed = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    taken = copies(keyed, plan, seed).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix takes each stored document, with its source's size and target."""
    sizes, plan = plan_mix(read_table(spark, sf_dir, "documents"))
    return copies(sizes, plan).select("doc_id", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size")).alias("taken"), "copies")
