"""Keep one row per key under an explicit ordering.

The winner of each key is the first row of a ``row_number()`` window, filtered to rank 1. Spark
plans this as a group limit on both sides of the shuffle: every map task first keeps only its best
row per key (``WindowGroupLimit`` in partial mode), so a key that holds a large share of the rows
(bulk re-sends, exact copies) arrives at its reducer as at most one row per map task, never whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One ordering term: a column, its direction, and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, descending=True, nulls_last=nulls_last)


def asc(column: str, nulls_last: bool = False) -> Order:
    return Order(column, descending=False, nulls_last=nulls_last)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    tie_break_all: bool = True,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    With ``tie_break_all`` the remaining columns (ascending, nulls first) break ties, so the result
    is deterministic even when rows of a key agree on every ordering column.
    """
    sort = [o.expr() for o in order]
    if tie_break_all:
        named = {o.column for o in order} | set(keys)
        sort += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are exact copies of each other.

    Implemented as an aggregate, so copies are combined on the map side before the shuffle.
    """
    return df.dropDuplicates([key])
