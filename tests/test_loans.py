"""Loan and score jobs on small made-up tables, and the CSV reader on made-up files."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from kredo.plans import loans
from kredo.sources.csv_files import load_csv_folder
from kredo.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 3) + dt.timedelta(days=n, hours=hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loans"))

    def payment(n, customer, when, value):
        return (f"TransactionId_{n}", "BatchId_1", "A", "S", customer, "UGX", 256, "P1", "I", "tv", "C", value, abs(value),
                when.strftime("%Y-%m-%dT%H:%M:%SZ"), 2, 0)

    tables = {
        "transactions": ([payment(1, "a", day(0), 10.0), payment(2, "a", day(3, 5), 30.0), payment(3, "a", day(9), 50.0),
                          payment(4, "b", day(8), 7.0)], TRANSACTION_SCHEMA),
        "loans": ([(1, "a", day(5), 100.0, True), (2, "a", day(3, 5), 50.0, False), (3, "b", day(1), None, True),
                   (4, "c", day(9), float("nan"), True), (5, "a", day(9), 9.0, None), (6, None, day(9), 9.0, False)],
                  "loan_id long, CustomerId string, issued_at timestamp_ntz, principal double, defaulted boolean"),
        "risk_labels": ([("a", 1, day(50)), ("b", 0, day(50)), ("b", 0, day(50))],
                        "CustomerId string, is_high_risk int, labelled_at timestamp_ntz"),
        "model_scores": ([("m", day(0), "a", 0.05), ("m", day(0), "a", 0.05), ("m", day(4), "a", 0.62), ("m", day(0), "b", 0.2),
                          ("m", day(0), "c", float("nan")), ("m", day(4), "b", 0.4), ("n", day(0), "a", 1.0)],
                         "model string, scored_at timestamp_ntz, CustomerId string, score double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_features_stop_before_the_loan(spark, folder):
    rows = {r["loan_id"]: r for r in loans.loan_training_set(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1]["Frequency"], rows[1]["Value_sum"], rows[1]["Recency"], rows[1]["defaulted"]) == (2, 40.0, 1, 1)
    assert (rows[2]["Frequency"], rows[2]["Recency"]) == (1, 3)
    assert (rows[3]["Frequency"], rows[3]["Value_sum"], rows[3]["Recency"], rows[3]["ProviderId"]) == (0, 0.0, None, "MISSING")


def test_history_has_every_customer_in_later_snapshots(spark, folder):
    rows = {(r["snapshot"], r["CustomerId"]): r for r in loans.customer_feature_history(spark, folder).collect()}
    assert {key: (r["Frequency"], r["Recency"]) for key, r in rows.items()} == {
        (day(7), "a"): (2, 3), (day(14), "a"): (3, 5), (day(14), "b"): (1, 6)}


def test_default_rates_by_label(spark, folder):
    rows = {r["label"]: tuple(r)[1:] for r in loans.proxy_label_check(spark, folder).collect()}
    assert rows == {"high_risk": (1, 2, 1, 0.5), "not_high_risk": (1, 1, 1, 1.0), "unlabelled": (1, 1, 1, 1.0)}


def test_approvals_use_the_score_known_at_issue(spark, folder):
    rows = {(r["model"], r["cutoff_pct"]): tuple(r)[2:] for r in loans.approval_cutoffs(spark, folder).collect()}
    assert len(rows) == 40
    assert rows["m", 5] == (3, 0, 0, None, 0.0)
    assert rows["m", 10] == (3, 1, 0, 0.0, 0.0)
    assert rows["m", 25] == (3, 2, 1, 0.5, 0.0)
    assert rows["m", 65] == (3, 3, 2, 2 / 3, 100.0)
    assert rows["n", 100] == (2, 0, 0, None, 0.0)


def test_drift_of_the_latest_run(spark, folder):
    row, = loans.model_scores_drift(spark, folder).collect()
    assert (row["model"], row["n_previous"], row["n_latest"], row["ks"]) == ("m", 2, 2, 1.0)
    shares = [(1.5, 0.5), (1.5, 0.5), (0.5, 2.5)]
    assert math.isclose(row["psi"], sum((b - a) / 2.5 * math.log(b / a) for a, b in shares))


def test_csv_files_keep_text_exactly(spark, tmp_path):
    header = ",".join(TRANSACTION_COLUMNS)
    (tmp_path / "a.csv").write_text(header + '\nT1,B,A,S, C ,UGX,256,P,"NA","a ""b"",\nc",,-1.5e3,NaN,,2,0\n', newline="")
    (tmp_path / "b.csv").write_text(header + "\nT2,null,A,S,é,UGX,,P,I,x,C,1,2,t,2,0\n", newline="")
    rows = {r["TransactionId"]: r for r in load_csv_folder(spark, str(tmp_path)).collect()}
    assert rows["T1"]["CustomerId"] == " C " and rows["T1"]["ProductCategory"] == 'a "b",\nc'
    assert rows["T1"]["ProductId"] is rows["T1"]["ChannelId"] is rows["T1"]["Value"] is rows["T2"]["BatchId"] is None
    assert (rows["T1"]["Amount"], rows["T1"]["CountryCode"], rows["T2"]["CustomerId"]) == (-1500.0, 256, "é")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_csv_folder(spark, str(tmp_path / "missing"))
