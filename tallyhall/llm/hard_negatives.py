"""Hard negatives for contrastive training: rows that look almost like an anchor's positives but
carry another label.

Every anchor is compared with every row, in blocks: each task multiplies its rows with a bounded
set of anchors and passes on only what can still be in the result, never all pairs. What is passed
on goes through a secondary sort: Spark deals it out by anchor and sorts it by descending score and
id within each partition. A streaming pass then opens a window at each positive and gives out the
negatives that fall into it, holding a few counters for one anchor at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored
from tallyhall.session import new_run_dir

#: Anchors compared at a time. They travel to every task, so their number is bounded.
ANCHORS_AT_ONCE = 8192
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 1 << 21
#: Scores below this size are exact as floating-point numbers.
EXACT = float(1 << 53)
LEAST = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each of them gets, and the shares of
    the positive's score, in percent, between which a negative must lie."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95


def usable(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) of the rows of ``rows`` (vec_id, label, embedding) that can take part,
    with whole-number components ``floor(scale * x)``. Rows lacking an id, a label or a vector, or
    with a component that isn't a finite number, can't."""
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
    )


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    full = int(lengths.max(initial=0))
    if len(lengths) and (lengths == full).all():
        out = values.reshape(len(lengths), full)
    else:
        out = np.zeros((len(lengths), full), np.int64)
        out[np.arange(full) < lengths[:, None]] = values
    if width is None or width == full:
        return out
    return np.pad(out[:, :width], ((0, 0), (0, max(0, width - full))))


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products of every anchor with every row."""
    bound = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if bound < EXACT:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def foremost(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which allowed entries are among the first ``n`` of their line, and the line's n-th score.
    Higher scores come first, and of equal ones those further left."""
    lines, width = scores.shape
    if width < n:
        return allowed, np.full(lines, LEAST)
    masked = np.where(allowed, scores, LEAST)
    cut = np.partition(masked, width - n, axis=1)[:, width - n]
    above = masked > cut[:, None]
    level = allowed & (masked == cut[:, None])
    room = n - above.sum(1, keepdims=True)
    return above | (level & (np.cumsum(level, 1) <= room)), cut


@dataclass(frozen=True)
class Wanted:
    """What every anchor still seeks: its ``n`` first rows scoring from ``low`` to ``high``, of the
    anchor's own label or of others."""

    same_label: bool
    low: np.ndarray
    high: np.ndarray
    n: int


def candidates(rows: DataFrame, anchors: pa.Table, wanted: list[Wanted]) -> DataFrame:
    """(anchor, score, id) of rows that may be among the ``wanted`` ones, at least all that are.

    Each task looks at its own rows, in blocks, and leaves out a row once enough others precede it.
    """
    ids = anchors["id"].to_numpy()
    labels = anchors["label"].to_numpy()
    vectors = matrix(anchors["vector"].combine_chunks())
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [w.low.copy() for w in wanted]
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                part = part.take(pa.array(np.argsort(part["id"].to_numpy(), kind="stable")))
                row_ids, row_labels = part["id"].to_numpy(), part["label"].to_numpy()
                scores = products(vectors, matrix(part["vector"], vectors.shape[1]))
                same = labels[:, None] == row_labels
                other = ids[:, None] != row_ids
                found = np.zeros(scores.shape, bool)
                for floor, w in zip(floors, wanted, strict=True):
                    kind = same if w.same_label else ~same
                    fits = kind & other & (scores >= floor[:, None]) & (scores <= w.high[:, None])
                    first, cut = foremost(scores, fits, w.n)
                    found |= first
                    np.maximum(floor, cut, out=floor)
                a, r = np.nonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a]), pa.array(scores[a, r]), pa.array(row_ids[r])], ["anchor", "score", "id"]
                )

    return rows.mapInArrow(compared, "anchor long, score long, id long")


def first_positives(rows: DataFrame, anchors: pa.Table, n: int) -> pa.Table:
    """(anchor, score, id) of the first ``n`` rows that share each anchor's label, the anchor's own
    id aside. ``anchors`` is a bounded set, so its positives are too."""
    every = np.full(len(anchors), LEAST), np.full(len(anchors), np.iinfo(np.int64).max)
    near = candidates(rows, anchors, [Wanted(True, *every, n)])
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place").toArrow()


def negative_windows(anchors: pa.Table, positives: pa.Table, mining: Mining) -> list[Wanted]:
    """One window of scores for each positive of each anchor; anchors with fewer have empty ones."""
    places = {a: i for i, a in enumerate(anchors["id"].to_pylist())}
    low = np.ones((mining.positives, len(places)), np.int64)
    high = np.zeros_like(low)
    used = np.zeros(len(places), int)
    for anchor, score in zip(positives["anchor"].to_pylist(), positives["score"].to_pylist(), strict=True):
        i = places[anchor]
        low[used[i], i] = -(-mining.least_percent * score // 100)
        high[used[i], i] = mining.most_percent * score // 100
        used[i] += 1
    return [Wanted(False, lo, hi, mining.negatives) for lo, hi in zip(low, high, strict=True)]


def give_out(records: DataFrame, mining: Mining) -> DataFrame:
    """The negatives of each positive, from ``records`` (anchor, score, negative, id).

    Records are dealt out by anchor and sorted within partitions, positives first among equal
    scores. A pass over them keeps a window for each positive of the current anchor only.
    """

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, best, given = window
                    low, high = mining.least_percent * best, mining.most_percent * best
                    if given < mining.negatives and low <= 100 * score <= high:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, row, best, score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], NEGATIVES.replace(",", "").split()[::2]
            )

    ordered = records.repartition("anchor").sortWithinPartitions(
        "anchor", F.desc("score"), "negative", "id"
    )
    return ordered.select("anchor", "score", "negative", "id").mapInArrow(streamed, NEGATIVES)


NEGATIVES = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (see ``usable``), in order of ``rank``.

    A row's score is its inner product with the anchor; higher scores come first, ties by smaller
    id. Of several anchor rows with one id, that with the smallest label and vector is used; other
    repeated rows each count. A shorter vector counts as filled up with zeros. An anchor without
    positives, or a positive without fitting negatives, has no rows. Scores must stay below 9e16.
    """
    spark = rows.sparkSession
    rows = stored(rows, "vectors")
    anchors = stored(
        rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.label", "row.vector"), "anchors",
    )
    path = new_run_dir(spark, "hard-negatives")
    parts = -(-anchors.count() // ANCHORS_AT_ONCE)
    for part in range(parts):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        positives = first_positives(rows, some, mining.positives)
        negatives = candidates(rows, some, negative_windows(some, positives, mining))
        records = negatives.withColumn("negative", F.lit(True)).unionByName(
            spark.createDataFrame(positives).withColumn("negative", F.lit(False))
        )
        give_out(records, mining).write.mode("append").parquet(path)
    return spark.read.schema(NEGATIVES).parquet(path) if parts else spark.createDataFrame([], NEGATIVES)
