"""Parsing raw CSV export files that arrive as text lines.

Each line is split into fields inside Spark with one regular expression
(``regexp_extract_all``), typed against the fixed 16-column payment schema,
and sent either to the parsed rows or to a quarantine table with a reason.
No schema is inferred and no line is dropped silently: every line is
skipped (a header or an empty line), parsed, or rejected.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.sources.sinks import store
from kredo.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, read_export_lines
from kredo.sources.transactions import batch_number, parse_payment_columns

log = logging.getLogger("kredo")

HEADER = ",".join(TRANSACTION_COLUMNS)
# Field texts that mean "missing", quoted or not.
NULL_TOKENS = ["", "NA", "null", "NaN"]
# The comma before a field and the field: a quoted one (quotes doubled inside) that
# ends at a comma or the line's end, or else anything up to the next comma. The
# possessive repeats keep the match free of backtracking, however long the field is.
FIELD_PATTERN = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_FIELDS = ["CountryCode", "PricingStrategy", "FraudResult"]
DECIMAL_FIELDS = ["Amount", "Value"]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "\\A\ufeff", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: quotes removed, doubled quotes undone, null tokens as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 0)
    stripped = F.transform(raw, lambda x: F.substring(x, 2, 1 << 30))
    unquoted = F.transform(
        stripped,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )
    return F.transform(unquoted, lambda x: F.when(x.isin(*NULL_TOKENS), F.lit(None)).otherwise(x))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every export line: status ('skipped', 'valid', 'rejected'), reason, typed fields."""
    text = clean_line(F.col("line"), F.col("line_no"))
    with_text = lines.withColumn("_text", text)
    skipped = (F.col("_text") == F.lit(HEADER)) | (F.col("_text") == F.lit(""))
    fields = split_fields(F.col("_text"))
    # The split fields are used by many expressions below; producing them with
    # a one-element explode (a Generate) keeps the optimizer from inlining the
    # split into every use, so each line is split once.
    df = with_text.select("*", F.explode(F.array(F.when(~skipped, fields))).alias("_f"))
    idx = {c: i for i, c in enumerate(TRANSACTION_COLUMNS)}

    def f(c: str) -> Column:
        return F.col("_f")[idx[c]]

    bad_int = [f(c).isNotNull() & (~f(c).rlike(INTEGER_PATTERN) | f(c).try_cast("int").isNull())
               for c in INTEGER_FIELDS]
    bad_dec = [f(c).isNotNull() & ~f(c).rlike(DECIMAL_PATTERN) for c in DECIMAL_FIELDS]
    any_bad = F.lit(False)
    for b in bad_int + bad_dec:
        any_bad = any_bad | b
    count_ok = F.size("_f") == len(TRANSACTION_COLUMNS)
    reason = F.when(skipped, F.lit(None)).when(~count_ok, F.lit("field_count")).when(any_bad, F.lit("bad_number"))
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    typed = []
    for field in TRANSACTION_SCHEMA.fields:
        c = field.name
        v = f(c)
        if c in INTEGER_FIELDS:
            v = v.try_cast("int")
        elif c in DECIMAL_FIELDS:
            v = v.try_cast("double")
        typed.append(F.when(status == "valid", v).alias(c))
    return df.select("file_name", "line_no", "line", status.alias("status"), reason.alias("reason"), *typed)


def scan_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").select("file_name", "line_no", *TRANSACTION_COLUMNS)


def reject_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def csv_export_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payment rows of the valid export lines; the rejected lines go to a quarantine table."""
    parsed = parse_lines(read_export_lines(spark, base_dir))
    store(reject_rows(parsed), "export_rejects")
    return scan_rows(parsed)


def csv_export_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines that fail parsing, with the reason (the quarantine table)."""
    return reject_rows(parse_lines(read_export_lines(spark, base_dir)))


def first_delivery_of_exports(rows: DataFrame) -> DataFrame:
    """One row per TransactionId: smallest batch number, then file name and line."""
    w = Window.partitionBy("TransactionId").orderBy(
        batch_number().asc_nulls_last(), "file_name", "line_no")
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def ingest_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load export files end to end: parse, quarantine, clean, keep first deliveries, store.

    The parsed lines are stored once so the quarantine table and the
    processed payments come from one parse of the text.
    """
    from kredo.session import materialize

    parsed = materialize(parse_lines(read_export_lines(spark, base_dir)))
    rejects = store(reject_rows(parsed), "export_rejects")
    payments = parse_payment_columns(first_delivery_of_exports(scan_rows(parsed)))
    stored = store(payments, "processed_payments_from_exports")
    log.info("ingest_export_files: stored payments and %d rejected lines", rejects.count())
    return stored
