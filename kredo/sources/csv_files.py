"""Reading payments from a folder of CSV files, however large each file is.

Files are read as lines, which lets Spark split them anywhere. Quoted text may hold line breaks,
so a line need not end a record: it does if the quotes before its end are even in number. Every
split counts its quotes; the sums over the splits before it tell how each of them begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.sources.csv_export import HEADER, split_fields
from kredo.sources.sinks import store
from kredo.sources.tables import TRANSACTION_SCHEMA


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Lines of one split at a time: the rows, the number of lines before them, and the quotes in and before each line."""
    last, lines, quotes = None, 0, 0
    for batch in batches:
        files, splits = batch.column("file"), batch.column("split").to_numpy()
        new = (np.diff(files.dictionary_encode().indices.to_numpy(), prepend=-1) != 0) | (np.diff(splits, prepend=-1) != 0)
        own = pc.count_substring(batch.column("value"), '"').to_numpy().astype(np.int64)
        edges = np.append(np.flatnonzero(new), batch.num_rows)
        for start, end in zip(edges[:-1], edges[1:]):
            if (here := (files[start].as_py(), splits[start])) != last:
                last, lines, quotes = here, 0, 0
            part = own[start:end]
            yield batch.slice(start, end - start), lines, part, quotes + np.cumsum(part) - part
            lines, quotes = lines + end - start, quotes + part.sum()


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes per split, and how many records of several lines begin in it if it starts outside or inside of quotes."""
    for rows, _, own, before in _in_order(batches):
        opens = [int(((own % 2 == 1) & (before % 2 == side)).sum()) for side in (0, 1)]
        yield pa.RecordBatch.from_arrays([rows.column("file")[:1], rows.column("split")[:1]] + [
            pa.array([n], pa.int64()) for n in (int(own.sum()), *opens)], ["file", "split", "quotes", "outside", "inside"])


def _number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with its place, and the number in its file of the record of several lines that it belongs to."""
    begun = 0
    for rows, lines, own, before in _in_order(batches):
        if lines == 0:
            begun = rows.column("records_before")[0].as_py()
        inside = (before + rows.column("quotes_before").to_numpy()) % 2 == 1
        number = begun + np.cumsum(~inside & (own % 2 == 1))
        begun = int(number[-1])
        yield pa.RecordBatch.from_arrays(
            [rows.column("file"), rows.column("split"), pa.array(np.arange(lines, lines + len(own))),
             pa.array(number, mask=~inside & (own % 2 == 0)), rows.column("value")], ["file", "split", "line", "record", "value"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all CSV files below ``path`` as text, with ``first`` for the first of each file.

    Only lines of records that go over several of them are shuffled. One row per split, of 128 MB
    by default, is broadcast to say how the split begins.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    counts = lines.mapInArrow(_count_quotes, "file string, split long, quotes long, outside long, inside long").groupBy(
        "file", "split").agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")])
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.withColumn("quotes_before", F.coalesce(F.sum("quotes").over(before), F.lit(0))).withColumn(
        "begun", F.when(F.col("quotes_before") % 2 == 0, F.col("outside")).otherwise(F.col("inside")))
    splits = store(begins.select("file", "split", "begun", "quotes_before", F.coalesce(
        F.sum("begun").over(before), F.lit(0)).alias("records_before")), "csv_splits")
    found = lines.join(F.broadcast(splits.drop("begun")), ["file", "split"]).mapInArrow(
        _number_records, "file string, split long, line long, record long, value string")
    first = (F.col("split") == 0) & (F.col("line") == 0)
    whole = found.where("record is null").select("value", first.alias("first"))
    if splits.where("begun > 0").isEmpty():
        return whole
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    joined = found.where("record is not null").groupBy("file", "record").agg(
        F.array_join(F.transform(parts, lambda part: part.value), "\n").alias("value"), F.max(first).alias("first"))
    return whole.unionByName(joined.select("value", "first"))


def load_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Payments of all CSV files below ``path``, typed as the stored payments are.

    Each file starts with a header of the 16 column names; quotes inside quoted text are
    doubled, and quoted text may hold line breaks. Empty fields, NA, null and NaN are null, and
    all other text is kept as it is. Empty lines are skipped. A missing path, another header, a row of
    another length or text in a numeric column stops the load with an error.
    """
    text = F.regexp_replace("value", r"\r\z", "")
    header = F.regexp_replace(text, "\\A\ufeff", "")
    checked = F.when(F.col("first"), F.when(header != HEADER, F.raise_error(F.concat(F.lit("not the expected CSV header: "), header)))
                     ).otherwise(text)
    records = csv_records(spark, path).select(checked.alias("text")).where("text != ''")
    fields = split_fields(F.col("text"))
    # The one-element explode keeps the optimizer from splitting a record once for every column.
    split = records.select("text", F.explode(F.array(fields)).alias("fields"))
    wrong = F.raise_error(F.concat(F.lit("a CSV record without 16 fields: "), "text"))
    right = F.when(F.size("fields") == len(TRANSACTION_SCHEMA), F.col("fields")).otherwise(wrong)
    return split.select(F.explode(F.array(right)).alias("fields")).select(*[
        F.get("fields", F.lit(n)).cast(field.dataType).alias(field.name) for n, field in enumerate(TRANSACTION_SCHEMA.fields)])
