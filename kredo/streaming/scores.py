"""Risk scores of all customers, kept current while payments stream in.

Each micro-batch is merged into the stored payments, which drops repeats however far apart they
arrive. Only the customers it touched are aggregated anew; then every customer is scored, as a
newer payment moves everyone's recency. The model and its preprocessing are the saved ones:
nothing is fitted. Payments and features name the batches they hold, so a batch that is replayed
after a stop is neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.plans.merge import FeatureTable, PaymentTable, features_from_state, fresh_state, stored_payments
from kredo.plans.modeling import best_model, scores_of
from kredo.session import is_stored, new_run_id
from kredo.sources.transactions import clean_payments
from kredo.streaming.ingest import delivery_stream


class ScoreTable:
    """The current scores below ``path``: a log names the newest complete table."""

    def __init__(self, path: str):
        self.path = path

    def replace(self, scores: DataFrame) -> None:
        folder = f"scores-{new_run_id()}"
        scores.write.parquet(f"{self.path}/{folder}")
        scores.sparkSession.range(1).select(F.current_timestamp().alias("at"), F.lit(folder).alias("folder")).write.mode(
            "append").parquet(f"{self.path}/log")

    def read(self, spark: SparkSession) -> DataFrame | None:
        if not is_stored(spark, f"{self.path}/log"):
            return None
        newest = spark.read.parquet(f"{self.path}/log").orderBy(F.desc("at")).first()
        return spark.read.parquet(f"{self.path}/{newest['folder']}")


def run_score_stream(spark: SparkSession, stream: DataFrame, payments: PaymentTable, features: FeatureTable, scores: ScoreTable,
                     best: tuple, checkpoint: str) -> None:
    """Consume everything available, replacing the scores after each micro-batch."""

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        payments.merge(session, clean_payments(batch), load=f"epoch-{epoch_id}")
        features.update(session, payments)
        scores.replace(scores_of(features_from_state(features.state(session)), *best))

    query = (stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_customer_scores(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Scores of every customer by the best saved model, kept current as the next delivery streams in.

    ``state_dir`` holds payments, features, scores and the stream's progress; a run that is given
    the folder of an earlier one goes on where that stopped.
    """
    best = best_model(spark, base_dir)
    state_dir = state_dir or fresh_state(spark, "streams/customer_scores")
    payments = stored_payments(spark, base_dir, state_dir)
    features, scores = FeatureTable(f"{state_dir}/features"), ScoreTable(f"{state_dir}/scores")
    features.update(spark, payments)
    if scores.read(spark) is None:
        scores.replace(scores_of(features_from_state(features.state(spark)), *best))
    run_score_stream(spark, delivery_stream(spark, base_dir, "transactions_incoming"), payments, features, scores, best,
                     f"{state_dir}/checkpoint")
    return scores.read(spark)
