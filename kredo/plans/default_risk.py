"""What stored risk scores say about loan default: probabilities, their check, and how sure the metrics are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.operators.bootstrap import metric_intervals
from kredo.operators.calibration import calibrated, fit_curves
from kredo.plans.features import KEY
from kredo.plans.loans import closed_loans, loan_scores
from kredo.sources.sinks import store
from kredo.sources.tables import read_table

CUTOFF = "2025-05-01T00:00:00"


def _later_loans(spark: SparkSession, base_dir: str, cutoff: str) -> DataFrame:
    """Loans issued from ``cutoff`` on, with a default probability per model that learned from earlier ones."""
    scored = store(loan_scores(spark, base_dir, read_table(spark, base_dir, "loans")), "loan_scores")
    earlier = F.col("issued_at") < F.lit(cutoff).cast("timestamp_ntz")
    curves = store(fit_curves(scored.where(earlier & F.col("defaulted").isNotNull()), "defaulted"), "default_curves")
    principal = F.nanvl("principal", F.lit(None).cast("double"))
    return calibrated(scored.where(~earlier), curves, "default_probability").withColumn("principal", principal).withColumn(
        "expected_loss", F.col("default_probability") * F.col("principal"))


def loan_default_probabilities(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Default probability and expected loss of each loan issued from ``cutoff`` on, per model that scored it.

    The probabilities come from the outcomes of earlier loans; the curves are stored for later scoring.
    """
    return _later_loans(spark, base_dir, cutoff).select("loan_id", "model", "score", "default_probability", "expected_loss")


def default_calibration_check(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predicted against observed defaults and losses of later loans, per model and tenth of the score."""
    tenths = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    band = F.size(F.filter(tenths, lambda edge: edge <= F.col("score"))).alias("band")
    lost = F.sum(F.when(F.col("defaulted"), F.col("principal")))
    return _later_loans(spark, base_dir, cutoff).where("defaulted is not null").groupBy("model", band).agg(
        F.count("*").alias("n_loans"), F.count_if("defaulted").alias("n_defaults"),
        F.avg("default_probability").alias("mean_probability"), (F.count_if("defaulted") / F.count("*")).alias("default_rate"),
        F.coalesce(F.sum("expected_loss"), F.lit(0.0)).alias("expected_loss"), F.coalesce(lost, F.lit(0.0)).alias("actual_loss"))


def default_metric_intervals(spark: SparkSession, base_dir: str, resamples: int = 1000) -> DataFrame:
    """How well each model's stored scores predict default, with 95% intervals over resampled customers."""
    scored = loan_scores(spark, base_dir, closed_loans(spark, base_dir))
    return metric_intervals(scored, KEY, "defaulted", resamples=resamples).withColumnRenamed("n", "n_loans")
