"""Remove every long string of bytes that stands earlier in the corpus, wherever it begins.

Each window of ``length`` bytes has an anchor, the run of bytes in it with the smallest hash, so
equal windows have equal anchors. Neighbouring windows with one anchor make a fragment. Equal
fragments are copies as a whole: the first stays. Where different fragments share an anchor,
some of their windows may still be equal: the Burrows-Wheeler transforms of these fragments are
merged, which puts equal windows side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kredo.llm.grouped import whole_groups
from kredo.llm.transform_merge import repeats
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
BLOCK = 1 << 20
MERGED_AT_ONCE = 1 << 17
KEY = ["doc_id", "version"]
PLACE = [*KEY, "start", "windows"]
BASES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class _Rolling:
    """Hashes of any stretch of a block of bytes, after one pass over it."""

    def __init__(self, base: int, length: int):
        table = np.random.default_rng(base).integers(1, 2**63, 256, np.uint64)
        powers, self.inverses = (np.cumprod(np.append(np.uint64(1), np.full(BLOCK + length, factor, np.uint64)), dtype=np.uint64)
                                 for factor in (base, pow(base, -1, 1 << 64)))
        self.table, self.powers = table, powers

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.table[data] * self.powers[:len(data)], dtype=np.uint64)))

    def hashes(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * self.inverses[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(BASES[0])
        return mixed ^ mixed >> np.uint64(29)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:])


def fragments(data: np.ndarray, ends: np.ndarray, rolling: tuple[_Rolling, _Rolling],
              length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and hash of the fragments of one block of texts that end at ``ends``."""
    count = len(data) - length + 1
    size = min(ANCHOR, length // 2)
    sums = [one.sums(data) for one in rolling]
    grams = rolling[0].hashes(sums[0], slice(0, len(data) - size + 1), slice(size, len(data) + 1))
    low = np.uint64(0xFFFFFFFF)
    placed = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    anchor = (_least(placed, length - size + 1) & low).astype(np.int64)
    across = np.zeros(count + 1, np.int64)
    np.add.at(across, np.clip(ends - length + 1, 0, count), 1)
    np.add.at(across, np.clip(ends, 0, count), -1)
    anchor[np.cumsum(across[:-1]) > 0] = -1
    start = np.flatnonzero(np.diff(anchor, prepend=-2))
    windows = np.diff(start, append=count)
    start, windows = start[anchor[start] >= 0], windows[anchor[start] >= 0]
    return (start, windows, grams[anchor[start]].view(np.int64),
            rolling[1].hashes(sums[1], start, start + windows + length - 1).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``document``, with its id and a version; rows that are equal in both are one document.

    The version is a hash of the text where ids repeat, and else not needed.
    """
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    version = F.lit(0).cast("long") if unique else F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.select(F.struct("*").alias("document"), "doc_id", version.alias("version"))


def _with_spots(documents: DataFrame, spots: DataFrame, how: str) -> DataFrame:
    """``documents`` with a list of the rows that ``spots`` has for each of them."""
    columns = [c for c in spots.columns if c not in KEY]
    lists = spots.groupBy(*KEY).agg(F.collect_list(F.struct(*columns)).alias("spots"))
    same = documents.doc_id.eqNullSafe(lists.doc_id) & (documents.version == lists.version)
    return documents.join(lists, same, how).select(*[documents[c] for c in documents.columns], "spots")


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    texts = batch.column("document").field("text").cast(pa.binary())
    return [text or b"" for text in texts.to_pylist()]


def _order(batch: pa.RecordBatch) -> np.ndarray:
    """Place of each row's document in order of id and version; rows of one document have the same."""
    keys = pa.table({key: batch.column(key) for key in KEY})
    order = pa.compute.sort_indices(keys, [(key, "ascending") for key in KEY], null_placement="at_start").to_numpy()
    ordered = keys.take(order).to_pydict()
    rows = list(zip(*ordered.values()))
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum([n > 0 and row != rows[n - 1] for n, row in enumerate(rows)])
    return place


def _cut_into_fragments(length: int):
    """All fragments of the texts; ``copied`` if an equal one stands earlier among the documents at hand.

    Copies need not meet the others with their anchor again, so they get one that spreads them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = tuple(_Rolling(base, length) for base in BASES)
        for batch in batches:
            texts = _texts(batch)
            ends = np.cumsum([len(text) for text in texts])
            data, place = np.frombuffer(b"".join(texts), np.uint8), _order(batch)
            found = []
            for begin in range(0, len(data) - length + 1, BLOCK):
                part = data[begin:begin + BLOCK + length - 1]
                inside = ends[np.searchsorted(ends, begin, "right"):np.searchsorted(ends, begin + len(part))]
                start, *others = fragments(part, inside - begin, rolling, length)
                found.append((start + begin, *others))
            if found:
                start, windows, anchor, code = map(np.concatenate, zip(*found))
                of = np.searchsorted(ends, start, "right")
                start -= np.append(0, ends)[of]
                order = np.lexsort((start, place[of], code, anchor))
                of, start, windows, anchor, code = (column[order] for column in (of, start, windows, anchor, code))
                here = place[of] << 32 | start
                new = (np.diff(anchor, prepend=~anchor[:1]) != 0) | (np.diff(code, prepend=~code[:1]) != 0)
                copied = here > here[new][np.cumsum(new) - 1]
                anchor = np.where(copied, (here.view(np.uint64) * np.uint64(BASES[0])).view(np.int64), anchor)
                rows = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(rows) for key in KEY]
                    + [pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(anchor), pa.array(code),
                       pa.array(copied)], [*PLACE, "anchor", "code", "copied"])

    return run


def _strings(length: int, single: bool):
    """The bytes of each fragment, or with ``single`` a row with two hashes for each of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, found = [], []
            for row, (text, spots) in enumerate(zip(_texts(batch), batch.column("spots").to_pylist())):
                for spot in spots:
                    start, windows = spot["start"], spot["windows"]
                    if single:
                        digests = (hashlib.blake2b(text[at:at + length], digest_size=16).digest()
                                   for at in range(start, start + windows))
                        found += [(at, 1, *np.frombuffer(digest, np.int64)) for at, digest in enumerate(digests, start)]
                    else:
                        found.append((start, windows, spot["anchor"], text[start:start + windows + length - 1]))
                    of += [row] * (len(found) - len(of))
            columns = list(zip(*found)) or [[]] * 4
            types = pa.int32(), pa.int32(), pa.int64(), pa.int64() if single else pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(of, pa.int64())) for key in KEY]
                + [pa.array(list(column), kind) for column, kind in zip(columns, types)],
                [*PLACE, "anchor", "code" if single else "string"])

    return run


def _merge(length: int):
    """Stretches of fragments that an earlier fragment with the same anchor has too."""

    def covered(table: pa.Table) -> pa.RecordBatch:
        of, start, end = repeats(table.column("string").to_pylist(), length)
        at = table.column("start").to_numpy()[of]
        return pa.RecordBatch.from_arrays(
            [table.column(key).combine_chunks().take(pa.array(of)) for key in KEY]
            + [pa.array((at + start).astype(np.int32)), pa.array((at + end).astype(np.int32))], [*KEY, "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["anchor"]):
            upto = np.concatenate(([0], np.cumsum(table.column("windows").to_numpy() + length)))[starts]
            begin = 0
            while begin < len(starts) - 1:
                end = max(begin + 1, int(np.searchsorted(upto, upto[begin] + MERGED_AT_ONCE, "right")) - 1)
                yield covered(table.slice(starts[begin], starts[end] - starts[begin]))
                begin = end

    return run


def _repeated(found: DataFrame) -> DataFrame:
    """The fragments that count: later copies (``copied``), and the first of each kind where an anchor has several ``kinds``.

    One shuffle by anchor brings fragments together. Most copies of a frequent one have been found before it.
    """
    group = Window.partitionBy("anchor")
    before = F.lag("code").over(group.orderBy("code", *PLACE))
    marked = found.withColumn("first", ~F.coalesce(before == F.col("code"), F.lit(False)))
    counted = marked.withColumn("kinds", F.count_if("first").over(group)).withColumn("copied", F.col("copied") | ~F.col("first"))
    return counted.where("copied or kinds > 1").select(*PLACE, "anchor", "kinds", "copied")


def repeated_strings(documents: DataFrame, length: int = LENGTH, crowd: int = 100_000) -> DataFrame:
    """All stretches of bytes to remove: ``(doc_id, version, start, end)``, which may overlap.

    An anchor with more than ``crowd`` different fragments would make one task's merge too large:
    the windows of those fragments are compared one by one, by their hashes, across all tasks.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {key}, version long, start int, windows int, anchor long"
    found = documents.mapInArrow(_cut_into_fragments(length), f"{place}, code long, copied boolean")
    found = store(_repeated(found), "repeated_fragments")
    firsts = found.where("not copied").drop("copied")
    strings = _with_spots(documents, firsts.where(F.col("kinds") <= crowd), "inner").mapInArrow(
        _strings(length, False), f"{place}, string binary")
    merged = strings.repartition("anchor").dropDuplicates([*PLACE, "anchor"]).sortWithinPartitions("anchor", *PLACE).mapInArrow(
        _merge(length), f"doc_id {key}, version long, start int, end int")
    copies = found.where("copied")
    crowded = firsts.where(F.col("kinds") > crowd)
    if not crowded.isEmpty():
        windows = _with_spots(documents, crowded, "inner").mapInArrow(_strings(length, True), f"{place}, code long")
        copies = copies.unionByName(_repeated(windows.distinct().withColumn("copied", F.lit(False))).where("copied"))
    return copies.select(*KEY, "start", (F.col("start") + F.col("windows") + length - 1).alias("end")).unionByName(merged)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(_texts(batch), batch.column("spots").to_pylist()):
            runs: list[list[int]] = []
            for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept.append(b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2])))
            removed.append([{"start": start, "end": end} for start, end in runs])
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(kept, pa.binary()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["document", "kept", "removed"])


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, crowd: int = 100_000) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` that stay, and ``removed``, the stretches that go.

    A byte goes if a string of ``length`` bytes (a multiple of ten) that covers it also starts
    earlier: in a document with a smaller ``doc_id``, or before it in its own. Strings end with
    their document and are judged on the whole texts, not on what is left of them. Every row stays.
    A null text is empty, null ids come first, different texts of one id are told apart by their
    hash, and rows that are equal in id and text are one document. Columns that are named
    ``kept`` or ``removed`` are replaced.
    """
    documents = _keyed(docs)
    joined = _with_spots(documents, repeated_strings(documents, length, crowd), "left")
    kind = documents.schema["document"].dataType.simpleString()
    found = joined.mapInArrow(_kept, f"document {kind}, kept binary, removed array<struct<start: int, end: int>>")
    return found.select(F.col("document").withField("kept", F.col("kept")).withField("removed", F.col("removed")).alias("document")
                        ).select("document.*")


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and hash of every stored document without the strings that stand earlier."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeated_strings(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
