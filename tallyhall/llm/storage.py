"""Intermediate tables of the corpus jobs, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.session import new_run_dir, settings

#: Most bytes that Spark gathers for a Python worker at once. It holds each batch several times
#: outside the heap, which at its own limit of 64 MB takes up to a gigabyte for two tasks.
BATCH_BYTES = 8 << 20
#: What ``stored`` sets while it writes. Spark keeps shuffle files until the driver happens to collect
#: its garbage, so those of one step would still lie on disk during the next ones. A stored table
#: never needs them again.
WRITE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return a scan of it.

    Used where later steps read the same rows more than once, or must not repeat expensive work
    when an executor is lost. Parquet keeps the copy compressed, unlike a checkpoint.
    """
    path = f"{new_run_dir(df.sparkSession, label)}"
    with settings(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def where_measured(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for a condition on columns that are costly to compute.

    Spark moves a plain filter below the projections that make its columns and repeats their whole
    expressions in it. It moves none past a row number, so here each column is computed once.
    """
    numbered = df.withColumn("row_number_", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("row_number_") >= 0)).drop("row_number_")
