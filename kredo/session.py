"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder that holds the tables jobs write.

    ``spark.checkpoint.dir`` names it; where that is unset, the folder given to
    ``setCheckpointDir`` serves, and else the session's warehouse. All three are
    shared by the driver and every executor, so stored tables, fitted state and
    stream progress outlive a lost executor. The configured folder comes first
    because it is the same in every session: what one run stores, the next finds.
    """
    path = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return path.rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the work folder."""
    return "/".join([work_dir(spark), "kredo", *parts])


def new_run_id() -> str:
    """A fresh identifier for one run of a job; folders it names are the run's own."""
    return uuid.uuid4().hex[:12]


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely: Spark leaves its success marker last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def materialize(df):
    """Write ``df`` as Parquet below the shared folder and continue from the written copy.

    Used where a table feeds several actions (a fit and then a transform): later
    steps read only the columns they need, and a lost executor recomputes from the
    stored copy rather than from the raw scan.
    """
    path = table_path(df.sparkSession, "steps", f"run={new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
