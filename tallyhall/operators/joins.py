"""Joins to lookup tables, broadcast only when their size is known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    known_small: bool = False,
) -> DataFrame:
    """Join ``fact`` to a lookup table on equal ``on`` columns (a null never matches).

    Pass ``known_small`` only for a lookup whose size is bounded by construction (one row per
    bucket, per calendar day, per load file); it is then broadcast. Otherwise Spark checks the
    size itself: the planner broadcasts a stored lookup whose files are under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution switches a shuffle join to
    a broadcast once the lookup's measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that both sides are shuffled and
    skewed keys are split (``spark.sql.adaptive.skewJoin.enabled``).
    """
    side = F.broadcast(dim) if known_small else dim
    return fact.join(side, list(on), how)
