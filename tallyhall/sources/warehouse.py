"""Warehouse layers as Parquet folders: idempotent rebuilds that hand a fresh scan to the next layer.

A layer (bronze, silver, gold, ...) is a folder, and a table is a Parquet dataset inside it. A
rebuild overwrites the whole table, so running a job twice from the same input gives the same
table. Parquet overwrite is not atomic: a reader that races a rebuild can see a partial table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Warehouse:
    """Folder-backed layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Rebuild ``layer.name`` from ``df`` and return a scan of the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))


def _sql_literal(value) -> str:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def _partition_files(df: DataFrame, path: str, partition_col: str) -> set[tuple]:
    """The files with rows of the table at ``path``, each with its partition; none before its first write."""
    try:
        table = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException:
        return set()
    return {tuple(r) for r in table.select(partition_col, F.col("_metadata.file_path")).distinct().collect()}


def replace_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Make the partitions ``values`` of the table at ``path`` hold exactly the rows of ``df``.

    ``df`` must only hold rows of those partitions. Partitions with rows are replaced by one
    dynamic partition overwrite (staged, then moved in at commit); partitions left without rows
    are cleared by a static overwrite with no rows, through an external catalog table over
    ``path``. Other partitions are not touched. Writing the same rows again gives the same table.
    A partition that still has its old files after the write got no rows, so ``df`` is computed once.
    """
    spark = df.sparkSession
    if not values:
        return
    before = _partition_files(df, path, partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    kept = {v for v, _ in before & _partition_files(df, path, partition_col)} if before else set()
    emptied = [v for v in values if v in kept]
    if not emptied:
        return
    token = uuid.uuid4().hex[:12]
    table, source = f"partitions_{token}", f"partitions_src_{token}"
    data_cols = [f for f in df.schema.fields if f.name != partition_col]
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(source)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for v in emptied:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {_sql_literal(v)}) "
                f"SELECT {cols} FROM {source}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(source)


def stage_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Store the coming content of partitions ``values`` beside the table at ``path``, and note that
    they are to be replaced. The table itself isn't touched."""
    if not values:
        return
    df.write.mode("overwrite").parquet(f"{path}_staged")
    _note(df.sparkSession, path, df.schema[partition_col], values)


def finish_partitions(spark: SparkSession, path: str, partition_col: str) -> None:
    """Replace the partitions that ``stage_partitions`` noted, if any are left over."""
    try:
        noted = [r[0] for r in spark.read.parquet(f"{path}_noted").collect()]
    except AnalysisException:
        return
    if noted:
        staged = spark.read.parquet(f"{path}_staged")
        replace_partitions(staged, path, partition_col, noted)
        _note(spark, path, staged.schema[partition_col], [])


def swap_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """``replace_partitions`` for tables whose old rows can't be made again.

    Moving partitions in isn't atomic, and a stop in between can leave one without its rows. Here the
    new content is complete on storage before the first partition changes. Call
    ``finish_partitions`` before reading the table again, so that a stopped replacement is completed.
    """
    stage_partitions(df, path, partition_col, values)
    finish_partitions(df.sparkSession, path, partition_col)


def _note(spark: SparkSession, path: str, field: T.StructField, values: list) -> None:
    noted = spark.createDataFrame([(v,) for v in values], T.StructType([field]))
    noted.coalesce(1).write.mode("overwrite").parquet(f"{path}_noted")
