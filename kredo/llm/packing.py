"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut where a sequence ends, so all but the last piece of each fill one. The
pieces are dealt at random into groups of bounded size, and each group is packed by
first-fit decreasing: the longest piece first, each into the first sequence with room.
A tournament tree over the sequences' free room finds that one in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from kredo.sources.sinks import store
from kredo.sources.tables import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = "<|endoftext|>"


@cache
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    """Byte-level tokenizer of a rank file's contents: a token in base 64 and its id on each line."""
    ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def pieces(docs: DataFrame, rank_path: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise and cut: ``(doc_id, start, length, ids_crc32, doc_tokens)``, one row per piece.

    ``start`` counts the document's tokens before the piece and ``doc_tokens`` all of them,
    with the id that ends a document. A null text is empty and has that id alone.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batch: pa.RecordBatch, encoding: tiktoken.Encoding) -> pa.RecordBatch:
        rows, starts, lengths, sums, totals = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
            ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
            for start in range(0, len(ids), sequence):
                part = ids[start:start + sequence]
                rows.append(row)
                starts.append(start)
                lengths.append(len(part))
                sums.append(zlib.crc32(part))
                totals.append(len(ids))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())),
             *[pa.array(values, pa.int64()) for values in (starts, lengths, sums, totals)]],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            yield cut(batch, encoding)

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, each in the first bin that has room.

    Equal lengths keep their order. The tree's leaves are the bins' free room and every
    inner node has the larger of its two children, so the first bin with room lies to the
    left whenever the left child is large enough.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(cut: DataFrame, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`pieces`.

    Every piece lies in one sequence, without gaps from offset 0. Groups get about
    ``group_pieces`` pieces each by a seeded hash; equal rows, as a mix with repeated documents
    has them, are dealt and placed one by one.
    """
    n_groups = max(1, round(cut.count() / group_pieces))
    salt = F.hash(F.lit(seed), "ids_crc32", "start", F.monotonically_increasing_id())
    grouped = store(cut.withColumn("group", F.pmod(salt, F.lit(n_groups)).cast("long")), "grouped_pieces")

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), sequence)
        first = table.column("group").to_numpy() * (1 << 32)
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(first + bins)).append_column(
            "offset", pa.array(offsets))

    schema = cut.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return grouped.groupBy("group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Tokenise, cut and pack the rows of ``docs``; see :func:`pieces` and :func:`pack`.

    ``rank_path`` is a tokenizer's rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(store(pieces(docs, path), "document_pieces"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each stored document's tokens lie in the packed sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
