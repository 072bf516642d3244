"""Combining facts and sources: drill-across at a shared grain, and stacking exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drill_across(
    facts: Mapping[str, tuple[DataFrame, Sequence[Column]]], by: Sequence[str]
) -> DataFrame:
    """Aggregate each fact to the grain ``by`` and set the results side by side.

    Rows of different facts are never joined to each other: each fact is reduced to one row per
    group first (partial aggregation keeps the shuffle small), and only the aggregates meet in a
    null-safe full outer join. A group present in one fact only has nulls for the other's
    measures.
    """
    result: DataFrame | None = None
    for df, measures in facts.values():
        agg = df.groupBy(*by).agg(*measures)
        if result is None:
            result = agg
            continue
        cond = [result[k].eqNullSafe(agg[k]) for k in by]
        joined = result.join(agg, cond, "full_outer")
        keys = [F.coalesce(result[k], agg[k]).alias(k) for k in by]
        rest_left = [result[c] for c in result.columns if c not in by]
        rest_right = [agg[c] for c in agg.columns if c not in by]
        result = joined.select(*keys, *rest_left, *rest_right)
    if result is None:
        raise ValueError("drill_across needs at least one fact")
    return result


def union_sources(frames: Mapping[str, DataFrame], origin_col: str | None = "origin") -> DataFrame:
    """Stack exports by column name, tagging each row with its origin and keeping duplicates.

    Columns missing from an export are null for its rows.
    """
    out: DataFrame | None = None
    for origin, df in frames.items():
        tagged = df.withColumn(origin_col, F.lit(origin)) if origin_col else df
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one frame")
    return out
