"""Rows that are rare but must not mislead an operator. All of them are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kredo.llm import html_text, line_dedup, mixing


def test_long_documents_do_not_carry_sources_off_their_targets(spark):
    docs = [(n, "w", "a") for n in range(1300)] + [(5000, "w " * 1500, "a"), (5001, "w " * 20000, "b"), (None, "w", "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    for seed in range(10):
        sizes, plan = mixing.plan_mix(table, weights=(1, 34), seed=seed)
        taken = mixing.copies(sizes, plan, seed).where("source = 'a'").agg(F.sum(F.col("copies") * F.col("size")), F.first("target"))
        words, target = taken.first()
        assert target == pytest.approx(22801 / 35) and abs(words - target) < 5


@pytest.mark.parametrize("html, text", [
    ("<a href=/o'brien>O'Brien wins</a> today", "O'Brien wins today"),
    ('<p title="5" tall">One', "One"),
    ('<p title="a > b">One', "One"),
    ("1 < 2 <3", "1 < 2 <3"),
    ("One<br class='", "One"),
])
def test_stray_quotes_in_tags(html, text):
    assert " ".join(block[1] for block in html_text.blocks(html)) == text


@pytest.mark.parametrize("part, end", [("<a ", ""), ("<div>", "x"), ("<div>", "</p></a>" * 16_000), ('<a b="', ""), ("<!x ", "")])
def test_reading_time_of_odd_pages(part, end):
    start = time.perf_counter()
    html_text.blocks(part * 16_000 + end)
    assert time.perf_counter() - start < 3


def test_pipeline_stages_keep_columns_of_any_name(spark):
    names = ["score", "lang_pred", "row_key", "removed_lines", "document", "spans", "left", "lines", "copies", "of", "own_text"]
    passage = "\n".join(f"line {n} of a passage that two of these documents share" for n in range(8))
    rows = [(0, "first words\n" + passage, "en", "a", 0), (1, "other text\n" + passage, None, "a", 0), (2, None, "en", None, 0),
            (3, "", "en", "b", 0), (None, "a text without an id", "en", "a", 0)]
    docs = spark.createDataFrame([(*row, *[f"{name} {row[0]}" for name in names]) for row in rows],
                                 ", ".join(["doc_id long, text string, lang string, source string, n_chars long",
                                            *[f"{name} string" for name in names]]))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        found = docs.collect()
        assert docs.columns == columns and {row["doc_id"] for row in found} == {0, 1, None}
        assert all(row[name] == f"{name} {row['doc_id']}" for row in found for name in names)
    assert {row["text"] for row in found} == {rows[0][1], "other text", rows[4][1]}


def test_spans_of_lines_are_joined_before_they_are_cut(spark):
    spans = [(1, 7, 5, 2), (1, 7, 0, 1), (1, 7, 1, 2), (1, 7, 5, 4), (1, 7, 6, 1), (None, 7, 2, 3)]
    rows = line_dedup._by_document(spark.createDataFrame(spans, "doc_id long, version long, start int, n_lines int"))
    assert {row["of_id"]: [tuple(span) for span in row["spans"]] for row in rows.collect()} == {1: [(0, 3), (5, 9)], None: [(2, 5)]}
    left = rows.select("of_id", line_dedup._lines_left(1, F.lit(7)).alias("left")).collect()
    assert {row["of_id"]: row["left"] for row in left} == {1: [3, 4], None: [1, 5, 6]}
