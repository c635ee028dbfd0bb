"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the ``k`` smallest hashes of a text's distinct shingles. Two
fingerprints estimate how alike two texts are, how much of one the other holds, and how
many distinct shingles there are; merging the fingerprints of two parts gives the
fingerprint of both. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kredo.sources.tables import read_table

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending.

    A text with fewer words than a shingle is one shingle; a null text or one without
    words has an empty sketch.
    """
    def shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
        hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words)))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashes = F.element_at(F.transform(F.array(words), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """Sketch of the union of what two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that are in both; 1 for two empty texts."""
    both = F.size(F.array_intersect(F.array_intersect(merge(a, b, k), a), b))
    return F.coalesce(F.try_divide(both, F.size(merge(a, b, k))), F.lit(1.0))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    position = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / position)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second also has; 1 for an empty first text."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(shared, distinct_shingles(a, k)), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda value: F.lower(F.lpad(F.hex(value), 16, "0"))), "")


def with_next(docs: DataFrame, text_parts: int) -> tuple[DataFrame, Window]:
    """Place each document beside its successor by ``doc_id``, without a global sort.

    The ids are cut into ranges that start at real ids. The documents that start a range
    are also sent to the range before it, marked ``ghost``, and those that start the first
    range follow the last one; so within each range a window sees every successor.
    Rows without an id come first, and rows with equal ids are ordered by text.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    cuts = [i / text_parts for i in range(1, text_parts)]
    found = docs.select(place.alias("place")).agg(
        F.min("place").alias("least"), F.percentile_approx("place", F.array(*map(F.lit, cuts or [0.5])), 10_000).alias("cuts")
    ).first()
    starts = sorted({found["least"], *(found["cuts"] or [])}) if found["least"] is not None else [0]
    bounds = F.lit(starts).cast("array<bigint>")
    range_no = F.size(F.filter(bounds, lambda start: start <= place))
    before = F.when(range_no == 1, F.lit(len(starts))).otherwise(range_no - 1)
    own = F.struct(range_no.alias("range_no"), F.lit(False).alias("wraps"), F.lit(False).alias("ghost"))
    extra = F.struct(before.alias("range_no"), (range_no == 1).alias("wraps"), F.lit(True).alias("ghost"))
    sent = F.when(F.array_contains(bounds, place), F.array(own, extra)).otherwise(F.array(own))
    rows = docs.select("doc_id", place.alias("place"), F.coalesce("text", F.lit("")).alias("text"),
                       F.explode(sent).alias("at")).select("doc_id", "place", "text", "at.*")
    return rows, Window.partitionBy("range_no").orderBy("wraps", "place", "ghost", "text")


def fingerprint_edits(docs: DataFrame, k: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare both and its successor.

    The edited text ends in the start of the next document (by ``doc_id``; the first
    follows the last) instead of its own second half. ``near_edited`` and ``near_next``
    estimate how much of the shingles the document shares with its edited copy and with
    the next document. Null texts count as empty, and two texts without words are alike.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, order = with_next(docs, parts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.lead("text").over(order), half))
    sketched = rows.withColumn("edited", edited).select(
        "doc_id", "range_no", "wraps", "place", "ghost", "text", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch(F.col("text"), k, shingle_words).alias("own"),
        F.when(~F.col("ghost"), sketch(F.col("edited"), k, shingle_words)).alias("changed"))
    beside = sketched.withColumn("next", F.lead("own").over(order)).where("not ghost")
    return beside.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"),
        resemblance(F.col("own"), F.col("next"), k).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every stored document and of its edited copy, with their likeness."""
    return fingerprint_edits(read_table(spark, sf_dir, "documents"))
