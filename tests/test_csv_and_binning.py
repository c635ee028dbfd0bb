"""The Spark export parser and the binning agree with plain-Python statements of their rules."""

from __future__ import annotations

import math

from binning_rules import brute_bins
from csv_rules import COLUMNS, classify
from kredo.operators.binning import fit_monotonic_bins
from kredo.plans.features import RFM_NUMERIC
from kredo.plans.preprocess import labelled
from kredo.sources import csv_export as cx
from kredo.sources.tables import EXPORT_LINE_SCHEMA, read_export_lines


def _check_lines(parsed):
    for r in parsed:
        status, reason, typed = classify(r["line_no"], r["line"])
        assert (r["status"], r["reason"]) == (status, reason), r["line"]
        if typed:
            for c in COLUMNS:
                a, b = typed[c], r[c]
                assert a == b or (isinstance(a, float) and math.isclose(a, b)), (c, r["line"])


def test_export_lines_of_the_odd_folder(spark, odd):
    _check_lines(cx.parse_lines(read_export_lines(spark, odd)).collect())


def test_made_up_export_lines(spark):
    # Made-up lines exercising quoting, null tokens, junk and separators.
    header = ",".join(COLUMNS)
    good = 'T_1,BatchId_2,A,S,C,UGX,"256",P,Pr,"cat, ""quoted""",Ch,-1.5e3,1500,2025-01-01T00:00:00Z,2,0'
    lines = [
        ("f.csv", 1, "﻿" + header),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, good.replace('"256"', "NA")),
        ("f.csv", 4, good.replace("1500", "1,500")),
        ("f.csv", 5, good.replace(",0", ",no")),
        ("f.csv", 6, "too,few,fields"),
        ("f.csv", 7, ""),
        ("f.csv", 8, header),
        ("f.csv", 9, good + ",junk tail"),
        ("f.csv", 10, good.replace("-1.5e3", "null")),
        ("f.csv", 11, good.replace("-1.5e3", "99999999999")),
        ("f.csv", 12, good.replace('"256"', "99999999999")),
    ]
    parsed = cx.parse_lines(spark.createDataFrame(lines, EXPORT_LINE_SCHEMA)).collect()
    _check_lines(parsed)
    by = {r["line_no"]: r for r in parsed}
    assert by[2]["ProductCategory"] == 'cat, "quoted"' and by[2]["Amount"] == -1500.0
    assert by[3]["CountryCode"] is None and by[3]["status"] == "valid"
    assert by[4]["reason"] == "field_count" and by[5]["reason"] == "bad_number"
    assert by[1]["status"] == by[7]["status"] == by[8]["status"] == "skipped"
    assert by[12]["reason"] == "bad_number"


def test_long_and_odd_fields(spark):
    # Made-up lines: an empty first field, a very long quoted field, line separators in quotes, two returns.
    good = 'T_1,BatchId_2,A,S,C,UGX,256,P,Pr,cat,Ch,1.5,1.5,2025-01-01T00:00:00Z,2,0'
    long = "x, " * 40_000
    lines = [
        ("f.csv", 2, good.removeprefix("T_1")),
        ("f.csv", 3, good.replace("cat", f'"{long}"')),
        ("f.csv", 4, good.replace("cat", '"a\rb\u2028c"')),
        ("f.csv", 5, good + "\r\r"),
    ]
    parsed = {r["line_no"]: r for r in cx.parse_lines(spark.createDataFrame(lines, EXPORT_LINE_SCHEMA)).collect()}
    assert parsed[2]["status"] == "valid" and parsed[2]["TransactionId"] is None and parsed[2]["BatchId"] == "BatchId_2"
    assert parsed[3]["ProductCategory"] == long
    assert parsed[4]["ProductCategory"] == "a\rb\u2028c"
    assert parsed[5]["reason"] == "bad_number"


def test_every_line_lands_in_exactly_one_place(spark, odd):
    lines = read_export_lines(spark, odd)
    n = lines.count()
    parsed = cx.parse_lines(lines)
    assert parsed.count() == n
    skipped = parsed.where("status = 'skipped'").count()
    assert skipped + cx.scan_rows(parsed).count() + cx.reject_rows(parsed).count() == n


def test_binning_matches_brute_force(spark, odd):
    f = labelled(spark, odd)
    model = fit_monotonic_bins(f, RFM_NUMERIC, "is_high_risk")
    want = sorted(brute_bins(f.toPandas(), RFM_NUMERIC, "is_high_risk"), key=lambda r: (r[0], r[1]))
    got = sorted(model.rows, key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:2] == b[:2] and tuple(a[4:]) == tuple(b[4:]), (a, b)
        for u, v in zip(a[2:4], b[2:4]):
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-12), (a, b)
    # the fitted bin numbers, applied to the fit rows, reproduce the counts

    for feat in RFM_NUMERIC:
        counts = {r["b"]: r["n"] for r in f.groupBy(model.bin_expr(feat).alias("b")).count().withColumnRenamed("count", "n").collect()}
        assert counts == {r[1]: r[4] for r in got if r[0] == feat}


def test_export_ingest_keeps_first_delivery(spark, odd):
    """Valid lines, then one row per payment: smallest batch number, file name, line."""
    import re

    lines = read_export_lines(spark, odd).collect()
    best = {}
    for r in lines:
        status, _, typed = classify(r["line_no"], r["line"])
        if status != "valid":
            continue
        m = re.fullmatch(r"BatchId_([0-9]+)", typed["BatchId"] or "")
        key = (int(m.group(1)) if m else float("inf"), typed["BatchId"] or "", r["file_name"], r["line_no"])
        cur = best.get(typed["TransactionId"])
        if cur is None or key < cur[0]:
            best[typed["TransactionId"]] = (key, typed)
    got = {r["TransactionId"]: r for r in cx.ingest_export_files(spark, odd).collect()}
    assert set(got) == set(best)
    for tid, (_, typed) in best.items():
        assert got[tid]["BatchId"] == typed["BatchId"]
        assert got[tid]["CustomerId"] == typed["CustomerId"]


def test_csv_files_split_anywhere_give_the_same_rows(spark, tmp_path):
    """One made-up file with line breaks in quoted text, read in splits of a few hundred bytes."""
    import csv
    import random

    from kredo.sources.csv_files import load_csv_folder
    from kredo.sources.tables import TRANSACTION_COLUMNS

    chance = random.Random(5)
    texts = ["tv", "a,b", 'say "x"', "two\nlines", 'a\n\n"\nb', " padded ", "a\r\nb", "é", "NA"]
    rows = [[f"T{n}", "B", *chance.choices(texts, k=4), "256", "P", "I", chance.choice(texts), "C", "1.5", "2", "t", "2", "0"]
            for n in range(400)]
    with open(tmp_path / "payments.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\r\n").writerows([TRANSACTION_COLUMNS, *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        found = {row["TransactionId"]: row for row in load_csv_folder(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(found) == 400
    for row in rows:
        assert [found[row[0]][c] for c in TRANSACTION_COLUMNS[2:6]] == [None if text == "NA" else text for text in row[2:6]]
        assert found[row[0]]["ProductCategory"] == (None if row[9] == "NA" else row[9]) and found[row[0]]["Amount"] == 1.5
