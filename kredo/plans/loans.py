"""Jobs on the outcome of small loans: training data, approval rules and a check of the proxy label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.functions.search import with_count_upto
from kredo.operators.running import features_at
from kredo.plans.features import KEY, NEED_RFM, RFM_COLUMNS, TIME
from kredo.session import materialize
from kredo.sources.labels import load_risk_labels
from kredo.sources.sinks import store
from kredo.sources.tables import read_table
from kredo.sources.transactions import load_payments

FEATURES = [c for c in RFM_COLUMNS if c != KEY]
CUTOFFS = list(range(5, 101, 5))
SCORE_RANGES = 4096


def closed_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans whose outcome is known."""
    return read_table(spark, base_dir, "loans").where("defaulted is not null")


def features_before(payments: DataFrame, times: DataFrame, until: str) -> DataFrame:
    """RFM features of customers as known at each of their own ``times`` (``CustomerId``, ``until``).

    Only earlier payments count. Each meets its customer's times once, as a sorted list, and
    belongs to the first that comes after it.
    """
    times = store(times.where(F.col(KEY).isNotNull()).select(KEY, until).distinct(), "feature_times")
    lists = times.groupBy(KEY).agg(F.sort_array(F.collect_list(until)).alias("_times"))
    longest = times.groupBy(KEY).count().agg(F.max("count")).first()[0] or 0
    met = with_count_upto(payments.join(lists, KEY), "_passed", "_times", TIME, longest)
    leading = met.withColumn(until, F.get("_times", F.col("_passed"))).where(F.col(until).isNotNull()).drop("_times", "_passed")
    return features_at(materialize(leading), times, until)


def loan_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each closed loan with its borrower's features as known when it was issued, and if it defaulted.

    Only payments before the loan count, so a model never learns from what came later. A
    borrower without any has no payments, sums of 0 and the category 'MISSING'.
    """
    loans = closed_loans(spark, base_dir).where(F.col(KEY).isNotNull())
    payments = load_payments(spark, base_dir, needed=NEED_RFM).where(F.col(TIME).isNotNull())
    known = features_before(payments, loans, "issued_at")
    return store(loans.join(known, [KEY, "issued_at"]).select(
        "loan_id", KEY, "issued_at", *FEATURES, F.col("defaulted").cast("int").alias("defaulted")), "loan_training_set")


def customer_feature_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer features as of the end of each week that has a payment.

    Payments are grouped by customer and week; the weeks merge into the history.
    """
    day = F.to_date(TIME)
    monday_after = F.date_add(day, 7 - F.weekday(day)).cast("timestamp_ntz")
    payments = materialize(load_payments(spark, base_dir, needed=NEED_RFM).where(F.col(TIME).isNotNull())
                           .withColumn("snapshot", monday_after))
    weeks = payments.select("snapshot").distinct()
    known = payments.where(F.col(KEY).isNotNull())
    first = known.groupBy(KEY).agg(F.min("snapshot").alias("first"))
    ends = weeks.agg(F.sort_array(F.collect_list("snapshot")).alias("ends"))
    points = materialize(first.withColumn("ends", ends.scalar()).select(
        KEY, F.explode(F.filter("ends", lambda end: end >= F.col("first"))).alias("snapshot")))
    return store(features_at(known, points, "snapshot").select("snapshot", KEY, *FEATURES), "customer_feature_history")


def proxy_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rates of customers flagged high risk, of others and of those without a flag."""
    loans = closed_loans(spark, base_dir).where(F.col(KEY).isNotNull())
    flag = F.col("is_high_risk")
    label = F.when(flag == 1, "high_risk").when(flag == 0, "not_high_risk").otherwise("unlabelled")
    return (loans.join(load_risk_labels(spark, base_dir), KEY, "left").groupBy(label.alias("label"))
            .agg(F.countDistinct(KEY).alias("n_customers"), F.count("*").alias("n_loans"),
                 F.count_if("defaulted").alias("n_defaults"))
            .withColumn("default_rate", F.col("n_defaults") / F.col("n_loans")))


def valid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored model scores between 0 and 1, each once."""
    scores = read_table(spark, base_dir, "model_scores").select("model", "scored_at", KEY, "score")
    return scores.where(F.col("score").between(0, 1)).distinct()


def loan_scores(spark: SparkSession, base_dir: str, loans: DataFrame) -> DataFrame:
    """Each of ``loans`` with the latest score per model that its customer had when it was issued.

    Of several scores with one time the highest counts.
    """
    return (loans.join(valid_scores(spark, base_dir), KEY).where("scored_at <= issued_at")
            .groupBy("model", "loan_id", KEY, "issued_at", "principal", "defaulted")
            .agg(F.max(F.struct("scored_at", "score")).alias("latest"))
            .select("model", *loans.columns, "latest.score"))


def approval_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and score cutoff, how many loans would be approved and how many of those defaulted.

    A loan has the latest score its customer had when it was issued. Loans are first
    counted by the lowest cutoff that approves them; only those counts meet the cutoffs.
    """
    scored = loan_scores(spark, base_dir, closed_loans(spark, base_dir))
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    lowest = F.array_min(F.filter(cutoffs, lambda cutoff: F.col("score") < cutoff / 100))
    lost = F.when(F.col("defaulted"), F.nanvl("principal", F.lit(None)))
    counts = scored.groupBy("model", lowest.alias("lowest")).agg(
        F.count("*").alias("loans"), F.count_if("defaulted").alias("defaults"), F.sum(lost).alias("lost"))
    approved = F.col("lowest") <= F.col("cutoff_pct")
    total = lambda c: F.coalesce(F.sum(F.when(approved, F.col(c))), F.lit(0))
    return counts.withColumn("cutoff_pct", F.explode(cutoffs)).groupBy("model", "cutoff_pct").agg(
        F.sum("loans").alias("n_loans"), total("loans").alias("n_approved"), total("defaults").alias("n_defaults"),
        F.try_divide(total("defaults"), total("loans")).alias("default_rate"),
        total("lost").cast("double").alias("lost_principal"))


def model_scores_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare the scores of each model's latest run with those of the run before.

    ``ks`` is the largest gap between the two distributions and ``psi`` the population
    stability index over the earlier run's tenths. Both come from counts per distinct score.
    """
    scores = valid_scores(spark, base_dir)
    runs = (scores.groupBy("model").agg(F.sort_array(F.collect_set("scored_at"), False).alias("runs"))
            .where(F.size("runs") > 1)
            .select("model", F.col("runs")[1].alias("previous_at"), F.col("runs")[0].alias("latest_at")))
    old, new = F.col("scored_at") == F.col("previous_at"), F.col("scored_at") == F.col("latest_at")
    counts = store(scores.join(runs, "model").where(old | new).groupBy("model", "previous_at", "latest_at", "score").agg(
        F.count_if(old).alias("old"), F.count_if(new).alias("new")), "score_counts")
    totals = counts.groupBy("model", "previous_at", "latest_at").agg(
        F.sum("old").alias("n_previous"), F.sum("new").alias("n_latest"),
        (F.sum(F.col("score") * F.col("old")) / F.sum("old")).alias("mean_previous"),
        (F.sum(F.col("score") * F.col("new")) / F.sum("new")).alias("mean_latest"))
    # Running totals: first over ranges of the score, then over the scores of each range.
    ranged = counts.withColumn("range", F.floor(F.col("score") * SCORE_RANGES))
    before = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("model", "range").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "model", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("old", "new")])
    upto = Window.partitionBy("model", "range").orderBy("score")
    running = ranged.join(starts, ["model", "range"]).select(
        "model", "score", "old", "new", *[(F.col(f"{c}_before") + F.sum(c).over(upto)).alias(f"{c}_upto") for c in ("old", "new")]
    ).join(totals, "model")
    tenths = [F.min(F.when(F.col("old_upto") * 10 >= F.col("n_previous") * j, F.col("score"))) for j in range(1, 10)]
    gap = F.abs(F.col("old_upto") / F.col("n_previous") - F.col("new_upto") / F.col("n_latest"))
    shape = running.groupBy("model").agg(F.max(gap).alias("ks"), F.array_distinct(F.array(*tenths)).alias("edges"))
    bins = counts.join(shape, "model").groupBy(
        "model", F.size(F.filter("edges", lambda edge: edge < F.col("score"))).alias("bin")).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    every = shape.join(totals, "model").withColumn("bin", F.explode(F.sequence(F.lit(0), F.size("edges"))))
    share = lambda n, total: (F.coalesce(F.col(n), F.lit(0)) + 0.5) / (F.col(total) + 0.5)
    before, after = share("old", "n_previous"), share("new", "n_latest")
    keys = ["model", "previous_at", "latest_at", "n_previous", "n_latest", "mean_previous", "mean_latest", "ks"]
    return every.join(bins, ["model", "bin"], "left").groupBy(*keys).agg(
        F.sum((after - before) * F.ln(after / before)).alias("psi"))
