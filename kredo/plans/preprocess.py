"""Encoding jobs: imputation, scaling, one-hot and Weight of Evidence.

Each job fits its state on one set of rows with a single aggregation and
applies it as a projection. Customer tables that are both fitted on and
transformed are checkpointed once, so the transaction scan runs once.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kredo.operators import encode, impute
from kredo.operators.binning import BinningModel, fit_monotonic_bins
from kredo.operators.woe import (WOE_COLUMNS, WoeModel, category_long, information_value,
                                 label_counts, look_up, woe_fit_table, woe_from_counts)
from kredo.plans.features import (KEY, RFM_CATEGORICAL, RFM_NUMERIC, attach_labels, labelled_features, resolved_payments,
                                  rfm_features)
from kredo.session import materialize, new_run_id, table_path
from kredo.sources.labels import load_risk_labels
from kredo.sources.sinks import store
from kredo.sources.transactions import load_payments

LABEL = "is_high_risk"
PAYMENT_CATEGORIES = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "CurrencyCode"]


# ---- reusable fitted steps --------------------------------------------------

class NumericBranch:
    """Median fill, then centring and scaling by the population std."""

    def __init__(self, columns: list[str] = RFM_NUMERIC):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> "NumericBranch":
        self.medians = impute.MedianImputer(self.columns).fit(df)
        self.scaler = impute.StandardScaler(self.columns).fit(impute.apply_fill(df, self.medians))
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return impute.apply_scale(impute.apply_fill(df, self.medians), self.scaler)

    def save(self, spark: SparkSession, path: str) -> None:
        impute.FittedColumns("numeric_branch", {**self.medians.stats, **self.scaler.stats}).save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NumericBranch":
        saved = impute.FittedColumns.load(spark, path)
        branch = cls(list(saved.stats.get("fill", {})))
        branch.medians = branch.scaler = impute.FittedColumns("numeric_branch", {"fill": {}, "mean": {}, "scale": {}} | saved.stats)
        return branch


class WoePreprocessor:
    """Numeric branch for the 11 numeric features, WoE for the six categories."""

    def __init__(self, numeric=RFM_NUMERIC, categorical=RFM_CATEGORICAL, label: str = LABEL,
                 smooth: float = 0.5):
        self.numeric, self.categorical, self.label, self.smooth = list(numeric), list(categorical), label, smooth

    def fit(self, df: DataFrame) -> "WoePreprocessor":
        df = validated(df, self.label)
        self.num = NumericBranch(self.numeric).fit(df)
        self.woe, _ = WoeModel.fit(df, self.categorical, self.label, self.smooth)
        return self

    def feature_columns(self) -> list[str]:
        return self.numeric + [c + "_WOE" for c in self.categorical]

    def transform(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """The key, the model inputs and, where ``df`` has it, the label, with the columns of ``keep``."""
        kept = [c for c in (KEY, *self.numeric, *self.categorical, self.label, *keep) if c in df.columns]
        return self.woe.transform(self.num.transform(df).select(*kept))

    def save(self, spark: SparkSession, path: str) -> None:
        self.num.save(spark, f"{path}/numeric")
        self.woe.save(spark, f"{path}/woe")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WoePreprocessor":
        """The preprocessor as fitted and saved, ready for rows it has never seen."""
        num, woe = NumericBranch.load(spark, f"{path}/numeric"), WoeModel.load(spark, f"{path}/woe")
        loaded = cls(num.columns, list(woe.medians))
        loaded.num, loaded.woe = num, woe
        return loaded


class OneHotPreprocessor:
    """Numbers filled and scaled, categories as numbered indicators; one row in, one row out."""

    def __init__(self, numeric=RFM_NUMERIC, categorical=RFM_CATEGORICAL):
        self.numeric, self.categorical = list(numeric), list(categorical)

    def fit(self, df: DataFrame) -> "OneHotPreprocessor":
        self.num = NumericBranch(self.numeric).fit(df)
        self.modes = impute.MostFrequentImputer(self.categorical).fit(df)
        known = encode.categories_long(impute.apply_text_fill(df, self.modes), self.categorical).distinct()
        self.vocabulary = encode.numbered(known, self.categorical)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """The key, the scaled numbers, ``n_indicators`` and the numbers of the ``active`` ones."""
        filled = impute.apply_text_fill(self.num.transform(df), self.modes)
        return encode.active_numbers(filled, self.categorical, self.vocabulary).select(
            KEY, *self.numeric, F.lit(self.vocabulary.count()).cast("int").alias("n_indicators"), "active")

    def save(self, spark: SparkSession, path: str) -> None:
        self.num.save(spark, f"{path}/numeric")
        self.modes.save(spark, f"{path}/most_frequent")
        self.vocabulary.write.parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneHotPreprocessor":
        num = NumericBranch.load(spark, f"{path}/numeric")
        modes = impute.FittedColumns.load(spark, f"{path}/most_frequent", str)
        modes.stats.setdefault("fill", {})
        loaded = cls(num.columns, list(modes.stats["fill"]))
        loaded.num, loaded.modes, loaded.vocabulary = num, modes, spark.read.parquet(f"{path}/vocabulary")
        return loaded


def with_vectors(matrix: DataFrame, numeric: list[str], name: str) -> DataFrame:
    """Store a one-hot matrix with each row also as one sparse vector, ``features``, for Spark's models.

    The numbers come first and the indicators after them. A vector is stored as a struct of
    its size, positions and values, so the column is written as that struct and read as vectors.
    """
    n = len(numeric)
    positions = F.concat(F.sequence(F.lit(0), F.lit(n - 1)) if n else F.array().cast("array<int>"),
                         F.transform("active", lambda i: i + n))
    values = F.concat(F.array(*numeric).cast("array<double>"), F.transform("active", lambda i: F.lit(1.0)))
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), (F.col("n_indicators") + n).alias("size"),
                      positions.alias("indices"), values.alias("values"))
    path = table_path(matrix.sparkSession, name, f"run={new_run_id()}")
    matrix.withColumn("features", vector).write.parquet(path)
    return matrix.sparkSession.read.schema(T.StructType([*matrix.schema, T.StructField("features", VectorUDT())])).parquet(path)


def validated(df: DataFrame, label: str) -> DataFrame:
    """Fail the job when a label is not 0 or 1 (checked inside the plan)."""
    bad = F.col(label).isNull() | ~F.col(label).isin(0, 1)
    return df.withColumn(label, F.when(bad, F.raise_error(F.lit(f"{label} must be 0 or 1")))
                         .otherwise(F.col(label)).cast("int"))


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(rfm_features(resolved_payments(spark, base_dir)))


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(labelled_features(spark, base_dir))


# ---- jobs -------------------------------------------------------------------

def impute_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer numeric features with gaps filled by column means."""
    f = customer_features(spark, base_dir)
    fitted = impute.MeanImputer(RFM_NUMERIC).fit(f)
    return impute.apply_fill(f, fitted)


def impute_median_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer numeric features: exact median fill, then standard scaling."""
    f = customer_features(spark, base_dir)
    branch = NumericBranch().fit(f)
    branch.save(spark, table_path(spark, "fitted/impute_median_scale", f"run={new_run_id()}"))
    return branch.transform(f)


def impute_most_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment categories with nulls filled by each column's most frequent value."""
    p = load_payments(spark, base_dir, needed=PAYMENT_CATEGORIES).select("TransactionId", *PAYMENT_CATEGORIES)
    p = materialize(p)
    fitted = impute.MostFrequentImputer(PAYMENT_CATEGORIES).fit(p)
    return impute.apply_text_fill(p, fitted)


def impute_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment categories with null as the category 'MISSING'."""
    cols = PAYMENT_CATEGORIES + ["PricingStrategy", "CountryCode"]
    p = load_payments(spark, base_dir, needed=cols).select("TransactionId", *cols)
    return impute.fill_constant(p, cols)


def onehot_drop_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer category indicators, first category of each column dropped (long form)."""
    f = customer_features(spark, base_dir)
    return encode.onehot_drop_first(f, KEY, RFM_CATEGORICAL)


def onehot_ignore_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators fitted on labelled customers, applied to all customers (long form)."""
    f = customer_features(spark, base_dir)
    fit_rows = f.join(labelled_keys(spark, base_dir), KEY, "left_semi")
    return encode.onehot_ignore_unknown(fit_rows, f, KEY, RFM_CATEGORICAL, "fitted/onehot_vocabulary")[0]


def labelled_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_risk_labels(spark, base_dir).select(KEY)


def woe_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed WoE per category of the six customer category columns."""
    table = woe_fit_table(validated(labelled(spark, base_dir), LABEL), RFM_CATEGORICAL, LABEL)
    return store(table.select(*WOE_COLUMNS), "fitted/woe_table")


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customers with each category replaced by its fitted WoE."""
    f = materialize(rfm_features(resolved_payments(spark, base_dir)))
    model, _ = WoeModel.fit(validated(attach_labels(f, load_risk_labels(spark, base_dir)), LABEL), RFM_CATEGORICAL, LABEL)
    return model.transform(f.select(KEY, *RFM_NUMERIC, *RFM_CATEGORICAL))


def information_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer category columns ranked by Information Value."""
    table = woe_fit_table(validated(labelled(spark, base_dir), LABEL), RFM_CATEGORICAL, LABEL)
    return information_value(table).select("feature", "iv", "n_categories", "rank")


FRAUD_CATEGORIES = ["ProviderId", "ProductCategory", "ChannelId", "PricingStrategy"]


def fraud_woe_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE of payment categories against confirmed fraud (positive = safer)."""
    p = load_payments(spark, base_dir, needed=FRAUD_CATEGORIES + ["FraudResult"]).where(
        F.col("FraudResult").isNotNull())
    return woe_fit_table(p, FRAUD_CATEGORIES, "FraudResult").select(*WOE_COLUMNS)


def monotonic_binning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile bins of each numeric customer feature with a monotonic high-risk rate."""
    f = validated(labelled(spark, base_dir), LABEL)
    model = fit_monotonic_bins(f, RFM_NUMERIC, LABEL)
    return store(model.table(spark).coalesce(1), "fitted/monotonic_bins")


def _binned_long(df: DataFrame, model: BinningModel, columns: list[str], label: str) -> DataFrame:
    return df.select(
        F.col(label).alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), model.bin_expr(c).cast("string").alias("category"))
                            for c in columns])).alias("s"),
    ).select("s.feature", "s.category", "_y")


def risk_driver_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 17 customer features ranked by Information Value (numeric ones via their bins)."""
    f = validated(labelled(spark, base_dir), LABEL)
    model = fit_monotonic_bins(f, RFM_NUMERIC, LABEL)
    cat = woe_fit_table(f, RFM_CATEGORICAL, LABEL)
    num = woe_from_counts(label_counts(_binned_long(f, model, RFM_NUMERIC, LABEL), ["feature", "category"]))
    both = cat.select("feature", "category", "p_good", "p_bad", "woe").unionByName(
        num.select("feature", "category", "p_good", "p_bad", "woe"))
    iv = information_value(both, "n_groups")
    kind = F.when(F.col("feature").isin(RFM_CATEGORICAL), F.lit("categorical")).otherwise(F.lit("numeric"))
    return iv.select("feature", kind.alias("kind"), "n_groups", "iv", "rank")


def woe_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin and WoE-encode every non-label customer feature automatically.

    Numeric features with more than five values are cut into monotonic
    quantile bins, the rest (and categories) keep one group per value, nulls
    their own group. Each group's WoE is ``ln(event share / non-event share)``
    without smoothing, 0 where a share is 0: the convention of the automatic
    encoder. Output: one row per customer with ``<feature>_woe`` columns.
    """
    f = validated(labelled(spark, base_dir), LABEL)
    model = fit_monotonic_bins(f, RFM_NUMERIC, LABEL)
    long = _binned_long(f, model, RFM_NUMERIC, LABEL).unionByName(category_long(f, RFM_CATEGORICAL, LABEL))
    counts = label_counts(long, ["feature", "category"])
    totals = counts.groupBy("feature").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    share = F.try_divide(F.col("bad") / F.col("all_bad"), F.col("good") / F.col("all_good"))
    table = store(counts.join(totals, "feature").select(
        "feature", "category", F.coalesce(F.ln(share), F.lit(0.0)).alias("woe")), "fitted/woe_auto")
    grouped = f.select(KEY, *[model.bin_expr(c).cast("string").alias(c) for c in RFM_NUMERIC], *RFM_CATEGORICAL, LABEL)
    return look_up(grouped, table, dict.fromkeys(RFM_NUMERIC + RFM_CATEGORICAL, 0.0), "_woe")


def preprocess_woe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-input preprocessing with WoE categories, fitted and applied on labelled customers."""
    f = labelled(spark, base_dir)
    pre = WoePreprocessor().fit(f)
    pre.save(spark, table_path(spark, "fitted/preprocess_woe", f"run={new_run_id()}"))
    return pre.transform(f)


def preprocess_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot preprocessing in long form: scaled numbers and category indicators."""
    f = customer_features(spark, base_dir)
    pre = OneHotPreprocessor().fit(f)
    pre.save(spark, table_path(spark, "fitted/preprocess_onehot", f"run={new_run_id()}"))
    filled = impute.apply_text_fill(pre.num.transform(f), pre.modes)
    numeric_long = filled.select(KEY, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in RFM_NUMERIC])).alias("s")
    ).select(KEY, "s.feature", "s.value")
    return numeric_long.unionByName(encode.indicators_long(filled, KEY, RFM_CATEGORICAL, pre.vocabulary.drop("number")))


def onehot_model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of the next delivery as model input, by the one-hot preprocessor fitted on those before.

    The preprocessor is saved and applied as loaded. The stored table also has each row as one vector.
    """
    path = table_path(spark, "fitted/onehot_model_matrix", f"run={new_run_id()}")
    OneHotPreprocessor().fit(customer_features(spark, base_dir)).save(spark, path)
    pre = OneHotPreprocessor.load(spark, path)
    new = rfm_features(resolved_payments(spark, base_dir, "transactions_incoming"))
    return with_vectors(pre.transform(new), pre.numeric, "onehot_model_matrix").drop("features")
