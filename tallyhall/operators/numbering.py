"""Dense numbering 1..n in a total order, without funnelling rows through one partition.

A global ``row_number()`` window puts every row in one task. Here rows are range-partitioned on
the ordering columns and sorted within each bucket; each row's position inside its bucket comes
from the partition-local part of ``monotonically_increasing_id``. The bucketed rows are then
checkpointed, because range boundaries come from sampling and must not change between the two
reads that follow. Bucket sizes (one row per bucket, a size bounded by the bucket count) give
each bucket its offset; a broadcast join adds it.

With grouping columns the numbering restarts in each group, and a group larger than a bucket is
spread across buckets, so no group, however large, is numbered by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.session import freeze

_LOW_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in the low 33 bits


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` (ascending, nulls first), restarting per ``partition_by``.

    ``order`` must make rows distinct within a group for the result to be deterministic.
    """
    group_cols = list(partition_by)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in group_cols] + [
        F.col(c) if isinstance(c, str) else c for c in order
    ]
    sort_cols = [c.asc_nulls_first() for c in sort_cols]
    pid = F.spark_partition_id().cast("long")
    bucketed = (
        df.repartitionByRange(_buckets(df, buckets), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, _LOW_BITS))
    )
    bucketed = freeze(bucketed)

    # Group values travel as one struct: struct equality treats null fields as equal, so a null
    # group value still finds its own offset.
    bucketed = bucketed.withColumn("_group", F.struct(*[F.col(g) for g in group_cols]))
    sizes = bucketed.groupBy("_bucket", "_group").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "_bucket",
        "_group",
        "_first",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
    )
    if not group_cols:
        # One row per bucket: its size is bounded by the bucket count, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    numbered = bucketed.join(offsets, ["_bucket", "_group"]).withColumn(
        name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    )
    return numbered.drop("_bucket", "_pos", "_offset", "_first", "_group")
