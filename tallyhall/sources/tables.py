"""Raw table access: each named table is one Parquet dataset under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
