"""Distinct counts that can be stored and combined: sets of whole-number keys as bitmaps.

A distinct count can't be added up, so asking for another period usually means reading the facts
again. Kept as bitmaps over dense keys, the sets behind the counts can be merged at any grain and
counted exactly. Keys are dealt into buckets of 32,768, one bitmap each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_sets(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """The set of ``key`` values per group: ``by``, ``bucket`` and ``keys``, one row per bucket."""
    return df.groupBy(*by, F.bitmap_bucket_number(key).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("keys")
    )


def merged(sets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unions of ``key_sets`` at a coarser or overlapping grain ``by``."""
    return sets.groupBy(*by, "bucket").agg(F.bitmap_or_agg("keys").alias("keys"))


def counted(sets: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """How many distinct keys each group holds, the sets of its rows united."""
    return merged(sets, by).groupBy(*by).agg(F.sum(F.bitmap_count("keys")).alias(name))
