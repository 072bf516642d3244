"""Continuous shipment ingestion with Structured Streaming.

Landed loads are read as a file stream; each micro-batch is kept in bronze and its items are merged
into silver. The stream's checkpoint records which files were consumed. A micro-batch repeated after
a failure replaces its own rows, so restarting the stream at any point gives the same final table.

The daily delivery counts are maintained from the same batches: every order month holding an old
or new version of a batch's items is recounted from the new silver (reading only those silver
partitions) and replaces its rows of the daily table, so re-sent, removed and months-late items
update earlier days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions import measures as M
from tallyhall.functions.columns import month_start, ratio
from tallyhall.plans import shipments as S
from tallyhall.plans.shipment_loads import (
    LOAD_COL,
    SILVER_PARTITION,
    read_partitioned_silver,
    silver_month_changes,
    touched_items,
)
from tallyhall.session import WIDE_ROWS, freeze, settings
from tallyhall.sources.warehouse import replace_partitions

#: Parquet keeps the least and greatest load time of each row group only for this type. With them, a
#: search for newer loads skips the older ones unread.
TIMES_WITH_STATISTICS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def daily_counts(silver: DataFrame) -> DataFrame:
    """Shipments, late deliveries and at-risk items per order day."""
    counts = silver.groupBy(F.to_date("order_date").alias("order_day")).agg(
        M.shipments().alias("shipments"),
        M.status_count(M.LATE_STATUS).alias("late_shipments"),
        F.count_if(F.col("late_delivery_risk")).alias("at_risk"),
    )
    return counts.withColumn("late_rate", ratio("late_shipments", "shipments"))


class SilverStream:
    """Merges each micro-batch of landed rows into month-partitioned silver (and daily counts).

    Every row is first kept in bronze, under the number of its batch. The batch's items are then
    decided anew from all of their versions there that can win, so it doesn't matter how a load is split over
    files and batches, or in which order loads arrive. A batch that is repeated replaces its own
    rows and comes to the same result.

    Replacing months isn't atomic: a stop in between can leave a month without its rows. The months
    are therefore recorded before they are replaced; a later batch that finds months recorded but
    not finished builds those from bronze first.
    """

    def __init__(self, spark: SparkSession, root: str, with_daily: bool = False):
        self.spark = spark
        root = root.rstrip("/")
        self.silver_path, self.daily_path = f"{root}/silver", f"{root}/daily"
        self.bronze_path, self.journal_path = f"{root}/bronze", f"{root}/_months"
        self.with_daily = with_daily

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        # A stream hands over its batches in a session of its own.
        with settings(self.spark, WIDE_ROWS), settings(batch.sparkSession, WIDE_ROWS | TIMES_WITH_STATISTICS):
            self.finish_interrupted()
            batch.write.mode("overwrite").parquet(f"{self.bronze_path}/_batch={epoch_id}")
            current = read_partitioned_silver(self.spark, self.silver_path)
            items = touched_items(self.bronze().where(F.col("_batch") == epoch_id))
            rows, months = silver_month_changes(current, self.versions(epoch_id), items)
            self._replace(rows, months, epoch_id)

    def versions(self, epoch_id: int) -> DataFrame:
        """The batch's rows, and the versions of its items in other batches that can win over them.

        A version from an older load never does, so while loads arrive in order nothing else is read,
        however long the history.
        """
        landed = self.bronze()
        own = landed.where(F.col("_batch") == epoch_id)
        others = landed.where(F.col("_batch") != epoch_id)
        first, undated = own.agg(F.min(LOAD_COL), F.count_if(F.col(LOAD_COL).isNull())).first()
        if not undated:
            others = others.where(F.col(LOAD_COL) >= F.lit(first))
        return own.unionByName(others.join(touched_items(own), S.ITEM_KEY, "left_semi").select(own.columns)).drop("_batch")

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path)

    def _replace(self, rows: DataFrame, months: list, epoch_id: int) -> None:
        self._record(months, epoch_id, False)
        replace_partitions(rows, self.silver_path, SILVER_PARTITION, months)
        if self.with_daily:
            self._update_daily(months)
        self._record(months, epoch_id, True)

    def _record(self, months: list, epoch_id: int, done: bool) -> None:
        """Note the state of a batch's months (a small file of its own)."""
        if months:
            rows = [(epoch_id, m, done) for m in months]
            journal = self.spark.createDataFrame(rows, "epoch long, month date, done boolean")
            journal.coalesce(1).write.mode("append").parquet(self.journal_path)

    def finish_interrupted(self) -> None:
        """Rebuild from bronze the months that a stopped batch was replacing."""
        try:
            journal = self.spark.read.parquet(self.journal_path)
        except AnalysisException:
            return
        unfinished = (
            journal.groupBy("epoch", "month").agg(F.max("done").alias("done")).where("not done").collect()
        )
        if not unfinished:
            return
        months = sorted({r["month"] for r in unfinished})
        silver = S.build_silver(self.bronze().drop("_batch")).withColumn(
            SILVER_PARTITION, month_start("order_date")
        )
        rows = silver.where(F.col(SILVER_PARTITION).isin(*[F.lit(m) for m in months]))
        replace_partitions(rows, self.silver_path, SILVER_PARTITION, months)
        if self.with_daily:
            self._update_daily(months)
        for epoch in {r["epoch"] for r in unfinished}:
            self._record([r["month"] for r in unfinished if r["epoch"] == epoch], epoch, True)

    def _update_daily(self, months: list) -> None:
        """Recount the order days of every silver month the batch replaced (the months holding
        old or new versions of its items) and replace those months of the daily table."""
        silver = read_partitioned_silver(self.spark, self.silver_path)
        touched = silver.where(F.col(SILVER_PARTITION).isin(*[F.lit(m) for m in months]))
        counts = freeze(daily_counts(touched).withColumn("month", F.trunc("order_day", "month")))
        replace_partitions(counts, self.daily_path, "month", months)

    def silver(self) -> DataFrame | None:
        current = read_partitioned_silver(self.spark, self.silver_path)
        return None if current is None else current.select(*S.SILVER_COLUMNS)

    def daily(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.daily_path).drop("month")
        except AnalysisException:
            return None


def start_silver_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    root: str,
    with_daily: bool = False,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, SilverStream]:
    """Start the stream over landed load files at ``source_path``.

    Files are consumed oldest first, ``files_per_batch`` per micro-batch. With ``available_now``
    the query processes what has landed and stops, which suits scheduled runs.
    """
    sink = SilverStream(spark, root, with_daily)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    writer = stream.writeStream.foreachBatch(sink.process).option(
        "checkpointLocation", f"{root.rstrip('/')}/_stream_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with settings(spark, WIDE_ROWS):
        return writer.start(), sink
