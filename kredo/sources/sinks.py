"""Writing stored tables.

Each write goes to a fresh folder of its own run below the shared work
folder, and the job continues from what was written: that cuts the lineage
(a lost executor recomputes from the stored files, not from the raw scan)
and never touches files an earlier run made.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kredo.session import new_run_id, table_path

log = logging.getLogger("kredo")


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``<work>/kredo/<name>/run=<id>`` and read it back."""
    spark = df.sparkSession
    path = table_path(spark, name, f"run={new_run_id()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("stored %s at %s", name, path)
    return spark.read.parquet(path)


def stored_path(df: DataFrame) -> str:
    """Folder a stored table was read from (first input path)."""
    files = df.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else ""
