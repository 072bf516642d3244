"""Session helpers: where intermediate tables live, and a default session for command-line runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``; every executor must be able to read it, so a
    machine-local folder is never invented here. The checkpoint directory of the SparkContext is
    aligned with it so that ``DataFrame.checkpoint`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/tallyhall/{label}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps read the same rows more than once and must see the same values, for
    example bucket boundaries that come from sampling. The checkpoint is reliable (written to the
    shared folder), so a lost executor does not lose it.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Jobs that run inside have these settings; afterwards the session has its own again."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: What ``small_tasks`` sets. Spark merges neighbouring shuffle partitions up to the advisory size, so
#: the many that it starts with only count where there are enough rows.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
}


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs that run inside read and shuffle in small pieces.

    Meant for sorts of wide rows, which take many times their stored size in memory: a task's share
    then stays the same however large the table is.
    """
    return settings(spark, SMALL_TASKS)


#: For jobs that pass on rows of many columns. Spark otherwise fuses their steps into one function so large
#: that the JVM compiles it late, and anew for every stage; as separate steps they are fast at once.
WIDE_ROWS = {"spark.sql.codegen.maxFields": "40"}


def default_session(app_name: str = "tallyhall", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are designed for: adaptive execution and skew splits."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
