"""Remove passages that repeat across documents, line by line.

Documents are cut into chunks of lines. A rolling hash over each line and the one after
it tells where to cut: a pair of lines that occurs nowhere else, or less often than the
pair beside it, is the edge of a passage. The edges follow the content alone, so a passage is
cut alike wherever it stands in a document. Chunks that occur more than once are compared
byte for byte with their first occurrence, which stays; the others are removed.

Copies that share different stretches of a text are cut differently. So what is left is
searched again for runs of lines with ``LINE_WORDS`` words or more: every shortest such run
from a line on, and up to a line, is looked up by its rolling hash. Those that overlap side by
side in the same two documents are joined, compared byte for byte, and removed from the later one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kredo.llm.mixing import word_count
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

LINE_WORDS = 50
KEY = ["doc_id", "version"]
BASE = 0x9E3779B97F4A7C15


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``document``, with a key that rows with equal id and text share."""
    return docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("version"),
                       F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))


def _same_document(left: DataFrame, right: DataFrame) -> Column:
    return left.doc_id.eqNullSafe(right.of_id) & (left.version == right.of_version)


def line_hashes(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """One row per line: its hash, the rolling hash with the next line, and if it may be long enough alone.

    A document's last line is paired with the document itself, which is a pair found nowhere else.
    """
    hashed = _keyed(docs).select(*KEY, "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
    rows = F.transform("hashes", lambda own, i: F.struct(
        own.alias("line"),
        F.when(i + 1 < F.size("hashes"), F.xxhash64(own, F.get("hashes", i + 1)))
        .otherwise(F.xxhash64(own, "version", "doc_id")).alias("pair"),
        (F.length(F.get("lines", i)) >= 2 * line_words - 1).alias("long")))
    return hashed.select(*KEY, F.posexplode(rows).alias("pos", "row")).select(*KEY, "pos", "row.*")


def chunks(hashes: DataFrame) -> DataFrame:
    """Cut documents at the edges of passages: ``(doc_id, version, start, n_lines, chunk)``.

    A long line is a passage by itself too, as it may stand alone elsewhere.
    """
    repeated = (hashes.groupBy("pair").agg(F.count("*").alias("seen"))
                .where("seen > 1").withColumnRenamed("pair", "of_pair"))
    counted = hashes.join(repeated, F.col("pair") == F.col("of_pair"), "left").withColumn(
        "seen", F.coalesce("seen", F.lit(1))).dropDuplicates([*KEY, "pos"])
    order = Window.partitionBy(*KEY).orderBy("pos")
    edge = (F.col("seen") < 2) | (F.col("seen") < F.greatest(F.lag("seen").over(order), F.lead("seen").over(order)))
    cut = counted.withColumn("edge", edge.cast("int"))
    numbered = cut.withColumn("part", F.coalesce(F.sum("edge").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
    lines = F.sort_array(F.collect_list(F.struct("pos", "line")))
    several = numbered.groupBy(*KEY, "part").agg(
        F.min("pos").alias("start"), F.count("*").cast("int").alias("n_lines"),
        F.xxhash64(F.transform(lines, lambda row: row.line)).alias("chunk")).where("n_lines > 1").drop("part")
    alone = hashes.where("long").select(*KEY, F.col("pos").alias("start"), F.lit(1).alias("n_lines"),
                                        F.xxhash64(F.array("line")).alias("chunk"))
    return several.unionByName(alone)


def repeated_passages(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """The chunks to remove: ``(doc_id, version, start, n_lines)``.

    A chunk counts as a passage if two or more of its lines have words, or if it is one
    line of at least ``line_words`` words. Its first occurrence by ``doc_id`` and line stays.
    """
    found = store(chunks(store(line_hashes(docs, line_words), "line_hashes")), "line_chunks")
    place = F.struct("doc_id", "version", "start")
    first = found.groupBy("chunk").agg(F.count("*").alias("seen"), F.min(place).alias("first")).where("seen > 1")
    spans = found.join(first.drop("seen"), "chunk").select(
        F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"), "start", "n_lines", "chunk",
        place.eqNullSafe(F.col("first")).alias("stays"))
    texts = _keyed(docs).drop("document")
    body = F.array_join(F.slice("lines", F.col("start") + 1, F.col("n_lines")), "\n")
    passages = texts.join(spans, _same_document(texts, spans)).select(
        *KEY, "start", "n_lines", "chunk", "stays", body.alias("body"))
    full_lines = F.regexp_count("body", F.lit(r"(?m)^.*[^\x20\x09-\x0D]"))
    passages = store(passages.where((full_lines > 1) | (word_count("body") >= line_words)), "repeated_chunks")
    kept = passages.where("stays").select("chunk", F.col("body").alias("first_body")).dropDuplicates(["chunk"])
    return passages.where("not stays").join(kept, "chunk").where("body = first_body").select(*KEY, "start", "n_lines")


def _by_document(spans: DataFrame) -> DataFrame:
    """All lines to remove from a document in one row, as ``spans`` in order that neither overlap nor touch."""
    order = Window.partitionBy(*KEY).orderBy("start")
    end = F.col("start") + F.col("n_lines")
    apart = F.coalesce(F.col("start") > F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    merged = spans.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(order)).groupBy(
        *KEY, "part").agg(F.min("start").alias("start"), F.max(end).alias("end"))
    return merged.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).withColumnsRenamed(
        {"doc_id": "of_id", "version": "of_version"})


def _lines_left(start: Column | int, end: Column) -> Column:
    """Positions of the lines from ``start`` up to ``end`` that lie in none of the document's ``spans``."""
    none = F.array().cast("array<int>")
    within = lambda first, last: F.when(first < last, F.sequence(first, last - 1)).otherwise(none)
    start = F.lit(start) if isinstance(start, int) else start
    met = F.filter(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")),
                   lambda span: (span.start < end) & (span.end > start))
    cut = F.flatten(F.transform(met, lambda span: F.sequence(F.greatest(span.start, start), F.least(span.end, end) - 1)))
    return F.array_except(within(start, end), cut)


def shortest_runs(hashes: np.ndarray, words: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """First line, end and rolling hash of the shortest runs of lines with ``least`` words.

    The lines of several documents follow each other; ``starts`` has where each begins, and the
    end. From each line with words on there is one run, and up to each one; together they cover
    every longer run. Runs with a line that has ``least`` words alone are left out.
    """
    upto = np.concatenate(([0], np.cumsum(words)))
    full = np.flatnonzero(words)
    document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[full]
    ends = np.searchsorted(upto, upto[full] + least)
    begins = np.searchsorted(upto, upto[full + 1] - least, "right") - 1
    onward, back = ends <= starts[document + 1], begins >= starts[document]
    runs = np.unique(np.stack([np.append(full[onward], begins[back]), np.append(ends[onward], full[back] + 1)]), axis=1)
    alone = np.concatenate(([0], np.cumsum(words >= least)))
    first, end = runs[:, alone[runs[0]] == alone[runs[1]]]
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)), dtype=np.uint64)
                        for base in (BASE, pow(BASE, -1, 1 << 64)))
    rolled = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers[:-1], dtype=np.uint64)))
    return first, end, ((rolled[end] - rolled[first]) * inverses[first]).view(np.int64)


def _runs_left(docs: DataFrame, cut: DataFrame, line_words: int) -> DataFrame:
    """The shortest long runs of the lines that ``cut`` leaves.

    ``start`` and ``end`` count all lines of a document, ``at`` and ``size`` only those left.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = batch.column("left")
            lines = left.flatten()
            starts = np.concatenate(([0], np.cumsum(left.value_lengths().to_numpy()))).astype(np.int64)
            pos, hashes, words = (lines.field(name).to_numpy() for name in ("pos", "line", "words"))
            first, end, rolled = shortest_runs(hashes, words.astype(np.int64), starts, line_words)
            of = np.searchsorted(starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), batch.column("version").take(pa.array(of)),
                 pa.array(first - starts[of], pa.int32()), pa.array(end - first, pa.int32()),
                 pa.array(pos[first], pa.int32()), pa.array(pos[end - 1] + 1, pa.int32()), pa.array(rolled)],
                [*KEY, "at", "size", "start", "end", "run"])

    lines = _keyed(docs).select(*KEY, F.transform("lines", lambda line, i: F.struct(
        i.alias("pos"), F.xxhash64(line).alias("line"), word_count(line).cast("int").alias("words"))).alias("lines"))
    left = lines.join(cut, _same_document(lines, cut), "left").select(
        *KEY, F.transform(_lines_left(0, F.size("lines")), lambda pos: F.get("lines", pos)).alias("left"))
    kind = left.schema["doc_id"].dataType.simpleString()
    return left.mapInArrow(run, f"doc_id {kind}, version long, at int, size int, start int, end int, run long")


def repeated_runs(docs: DataFrame, cut: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """Runs of ``line_words`` words or more that ``cut`` leaves and that stand earlier too: ``(doc_id, version, start, n_lines)``.

    Earlier is a document with a smaller ``doc_id``, or a place before the run in its own.
    """
    runs = store(_runs_left(docs, cut, line_words), "line_runs")
    first = runs.groupBy("run").agg(F.count("*").alias("seen"), F.min(F.struct(*KEY, "at", "start", "end")).alias("first"))
    source = F.struct("first.doc_id", "first.version")
    found = runs.join(first.where("seen > 1").drop("seen"), "run").withColumn("source", source).where(
        ~F.struct(*KEY).eqNullSafe(F.col("source")) | (F.col("first.at") + F.col("size") <= F.col("at")))
    side = Window.partitionBy(*KEY, "source", "shift").orderBy("at")
    before = side.rowsBetween(Window.unboundedPreceding, -1)
    joined = found.withColumn("shift", F.col("at") - F.col("first.at")).withColumn(
        "apart", F.coalesce(F.col("at") > F.max(F.col("at") + F.col("size")).over(before), F.lit(True)).cast("int")).withColumn(
        "part", F.sum("apart").over(side))
    spans = store(joined.groupBy(*KEY, "source", "shift", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.min("first.start").alias("first_start"), F.max("first.end").alias("first_end")).select(
        F.struct(*KEY, "start", "end").alias("place"),
        F.struct("source.*", F.col("first_start").alias("start"), F.col("first_end").alias("end")).alias("first")), "repeated_runs")
    places = spans.select(F.explode(F.array("place", "first")).alias("place")).distinct().select("place", "place.*")
    places = places.join(cut, _same_document(places, cut), "left").select(
        "place", _lines_left(F.col("start"), F.col("end")).alias("left"),
        F.col("doc_id").alias("of_id"), F.col("version").alias("of_version"))
    texts = _keyed(docs).drop("document")
    body = F.array_join(F.transform("left", lambda pos: F.get("lines", pos)), "\n")
    bodies = store(texts.join(places, _same_document(texts, places)).select("place", body.alias("body"))
                   .dropDuplicates(["place"]), "run_texts")
    firsts = bodies.select(F.col("place").alias("first"), F.col("body").alias("first_body"))
    return spans.join(bodies, "place").join(firsts, "first").where("body = first_body").select(
        "place.doc_id", "place.version", "place.start", (F.col("place.end") - F.col("place.start")).alias("n_lines"))


def cut_repeated_passages(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """Every row of ``docs`` as ``document``, its ``text`` without repeated passages, and ``removed_lines``.

    A text that was nothing but copies becomes empty. Texts without repeated passages, null
    ones included, are returned unchanged. Rows that are equal in ``doc_id`` and ``text`` are
    one document and keep the same text. Other columns may have any name and stay as they are.
    """
    passages = store(repeated_passages(docs, line_words), "repeated_passages")
    runs = repeated_runs(docs, _by_document(passages), line_words)
    spans = _by_document(passages.unionByName(runs))
    rows = _keyed(docs)
    left = rows.join(spans, _same_document(rows, spans), "left").select(
        "document", "spans", "lines", F.when(F.col("spans").isNotNull(), _lines_left(0, F.size("lines"))).alias("left"))
    kept = F.array_join(F.transform("left", lambda pos: F.get("lines", pos)), "\n")
    text = F.when(F.col("left").isNull(), F.col("document.text")).otherwise(kept)
    return left.select(F.col("document").withField("text", text).alias("document"),
                       F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).alias("removed_lines"))


def remove_repeated_passages(docs: DataFrame, line_words: int = LINE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and nothing else changed; see ``cut_repeated_passages``."""
    return cut_repeated_passages(docs, line_words).select("document.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored document without the passages that an earlier document already has."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return cut_repeated_passages(docs).select("document.*", "removed_lines")
