"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; similar documents differ in few of them.
Fingerprints within the radius are found without comparing all pairs: the bits are
cut into ``radius + 2`` blocks, so two fingerprints within the radius agree on at
least two whole blocks. Every pair of blocks makes shards of the fingerprints that
agree there, and each shard is searched through a BK-tree, whose edges carry the
Hamming distance of a child to its parent: a search for all within ``r`` of a point
at distance ``d`` from a node only follows its edges ``d - r`` to ``d + r``.

A shard's tree is built in the task that also holds the shard's queries, so trees are
never gathered on the driver. Equal fingerprints are searched once, and a shard
larger than a tree may be is spread over pairs of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from kredo.llm.components import connected_components
from kredo.llm.grouped import whole_groups
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

HASH_SEED = 42
TREE_SIZE = 8192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    A-Z count as a-z and words are runs of anything but ASCII white space. Every
    shingle votes as often as it occurs; a text with fewer words than a shingle is one
    shingle, and a text without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in zip(starts.tolist(), ends.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """One row ``(doc_id, fingerprint long)`` per document, in any order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def link_tree(points: np.ndarray, radius: int) -> np.ndarray:
    """Join the points of a shard that are within the radius, directly or through others.

    Returns for each point the position of the first point it is linked to. The tree
    is grown and searched level by level: the node of a subtree is compared with all
    searches that reached it, and each child gets only those whose distance fits its edge.
    """
    first = np.arange(len(points))
    everyone = np.arange(len(points))
    open_nodes = [(everyone, everyone)]
    while open_nodes:
        members, searches = open_nodes.pop()
        node, below = members[0], members[1:]
        away = np.bitwise_count(points[searches] ^ points[node]).astype(np.int64)
        merged = np.unique(first[searches[away <= radius]])
        if len(merged) > 1:
            first[np.isin(first, merged)] = merged[0]
        if len(below):
            edge = np.bitwise_count(points[below] ^ points[node])
            for distance in np.unique(edge).tolist():
                fits = searches[np.abs(away - distance) <= radius]
                open_nodes.append((below[edge == distance], fits))
    return first


SHARD = ["blocks", "bits", "part", "with_part"]


def _link_shards(radius: int):
    """Link the fingerprints of each shard, whose rows arrive side by side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, SHARD):
            points = table.column("fingerprint").to_numpy().view(np.uint64)
            first = np.arange(len(points))
            for group in np.flatnonzero(np.diff(starts) > 1).tolist():
                start, end = starts[group], starts[group + 1]
                first[start:end] = start + link_tree(points[start:end], radius)
            linked = np.flatnonzero(first != np.arange(len(points)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(points[at].view(np.int64)) for at in (linked, first[linked])], ["one", "other"])

    return run


def similar_fingerprints(distinct: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(one, other)`` that join all fingerprints within ``radius`` bits of each other.

    ``distinct`` has each fingerprint once, in the column ``fingerprint``. The links are
    enough to connect every such pair, but do not list each pair.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    point = F.col("fingerprint")
    shards = distinct.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("blocks"), point.bitwiseAND(F.lit(mask)).alias("bits"))
                            for n, mask in enumerate(signed)])).alias("shard"), point).select("shard.*", point)
    crowded = store(shards.groupBy("blocks", "bits").count().where(F.col("count") > tree_size)
                    .withColumn("parts", F.ceil(F.col("count") / tree_size)).drop("count"), "crowded_shards")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("part"), F.greatest(part, other).alias("with_part")))
    alone = F.array(F.struct(F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("with_part")))
    spread = shards.join(crowded, ["blocks", "bits"], "left").select(
        "blocks", "bits", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(pairs)).alias("cell"), point)
    cells = spread.select("blocks", "bits", "cell.*", point).repartition(*SHARD).sortWithinPartitions(*SHARD)
    return cells.mapInArrow(_link_shards(radius), "one long, other long")


def _component_ids(found: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, component_id)`` for each distinct fingerprint of ``found``."""
    distinct = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    links = similar_fingerprints(distinct.select("fingerprint"), radius)
    groups = connected_components(links, "one", "other")
    member = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
              .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    least = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return member.join(least, "component").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links. Null and
    empty texts share the fingerprint 0 and are linked like any others; rows with a null
    id get the component of their fingerprint. No further columns are read.
    """
    found = store(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    return found.join(_component_ids(found, radius), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest ``doc_id``.

    Rows are told apart by id and text, so neither null nor repeated ids join texts that
    are not alike. A row without an id stands for its group only if all others lack one too.
    Further columns may have any name and stay as they are.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", digest.alias("digest"))
    keyed = docs.select(F.struct("*").alias("document"), "text", key.alias("row_key"))
    found = store(fingerprints(keyed, "row_key", "text", shingle_words), "fingerprints")
    kept = _component_ids(found, radius).select(F.col("component_id").alias("kept_key")).distinct()
    return (keyed.join(kept, F.col("row_key") == F.col("kept_key"), "left_semi")
            .drop("text").dropDuplicates(["row_key"]).select("document.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
