"""Data-quality checks. Each returns a lazy DataFrame; a check passes when it returns no rows or
zero counts, and the caller decides whether a failure stops the pipeline.

Counting checks use ``count_if`` in a single aggregate, so one scan answers all rules and an empty
input gives zeros rather than nulls. Nulls pass range rules.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.columns import dec, ratio


def repeated_keys(df: DataFrame, keys: Sequence[str], count_col: str = "repetitions") -> DataFrame:
    """Non-null key values held by more than one row, with their row counts."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (
        present.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def null_counts(df: DataFrame, cols: Sequence[str], prefix: str = "null_") -> DataFrame:
    """One row: the null count of each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in cols])


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row: for each named rule (a predicate that is true on a bad row), the rows breaking it.

    A rule that evaluates to null (a null input) does not count.
    """
    return df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])


def missing_key_share(df: DataFrame, id_col: str, cols: Mapping[str, str]) -> DataFrame:
    """Distinct ids, ids missing each column, ids missing any of them, and that share.

    ``cols`` maps output names to columns. Expects one row per id.
    """
    any_missing = None
    parts = []
    for name, c in cols.items():
        parts.append(F.count_if(F.col(c).isNull()).alias(name))
        cond = F.col(c).isNull()
        any_missing = cond if any_missing is None else any_missing | cond
    counted = df.agg(
        F.count(id_col).alias("transactions"),
        *parts,
        F.count_if(any_missing).alias("missing_either"),
    )
    return counted.withColumn("share_missing", ratio("missing_either", "transactions"))


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by '|', a null part written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def side_by_side(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Turn several one-row, one-column counts into one row with a column per name.

    The counts are stacked and folded by a single global aggregate, so no join is needed.
    """
    stacked = None
    for name, df in counts.items():
        one = df.select(F.lit(name).alias("_name"), F.col(df.columns[0]).cast("long").alias("_value"))
        stacked = one if stacked is None else stacked.unionByName(one)
    return stacked.agg(*[F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n) for n in counts])


def reconcile_totals(
    source: DataFrame,
    statement: DataFrame,
    key: str | Sequence[str],
    count_col: str,
    amount_col: str,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare per-key counts and amounts of two systems.

    ``source`` and ``statement`` each hold one row per key (one or more columns) with
    ``count_col`` and ``amount_col``. ``status``: 'DIFF TRANSACCIONES' when counts differ; else
    'DIFF COSTO > 0.1%' when the amount gap is above ``tolerance`` of the statement amount; else
    'OK' (so a missing side or a zero statement amount is 'OK'). ``strict_status`` flags
    'MISSING SIDE' and 'ZERO BASELINE' first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    s = source.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.lit(True).alias("_in_source"),
        F.col(count_col).alias(f"source_{count_col}"),
        F.col(amount_col).alias(f"source_{amount_col}"),
    )
    t = statement.select(
        *[F.col(k).alias(f"_t_{k}") for k in keys],
        F.lit(True).alias("_in_statement"),
        F.col(count_col).alias(f"statement_{count_col}"),
        F.col(amount_col).alias(f"statement_{amount_col}"),
    )
    # Keys are expected non-null; callers leave out rows without a key on both sides.
    cond = None
    for k in keys:
        c = s[f"_s_{k}"] == t[f"_t_{k}"]
        cond = c if cond is None else cond & c
    joined = s.join(t, cond, "full_outer")
    sc, tc = F.col(f"source_{count_col}"), F.col(f"statement_{count_col}")
    sa, ta = F.col(f"source_{amount_col}"), F.col(f"statement_{amount_col}")
    gap = F.try_divide(F.abs(sa - ta), ta)
    pct = F.round(F.try_divide((sa - ta) * F.lit(100), ta), 2).cast("decimal(38,2)")
    status = (
        F.when(sc != tc, F.lit("DIFF TRANSACCIONES"))
        .when(gap > F.lit(tolerance), F.lit("DIFF COSTO > 0.1%"))
        .otherwise(F.lit("OK"))
    )
    strict = (
        F.when(F.col("_in_source").isNull() | F.col("_in_statement").isNull(), F.lit("MISSING SIDE"))
        .when(ta == 0, F.lit("ZERO BASELINE"))
        .otherwise(status)
    )
    return joined.select(
        *[F.coalesce(F.col(f"_s_{k}"), F.col(f"_t_{k}")).alias(k) for k in keys],
        sc, tc, sa, ta,
        pct.alias(f"diff_{amount_col}_pct"),
        status.alias("status"),
        strict.alias("strict_status"),
    )


def reconcile_metrics(
    source: DataFrame, statement: DataFrame, key: str, exact: Collection[str], tolerance_percent: float = 0.1
) -> DataFrame:
    """Compare two systems' values in long form (``key``, ``metric``, ``value``), each metric by its rule.

    ``diff_pct`` is the difference in percent of the statement's value. ``status``: metrics in ``exact``
    are 'DIFF' if both values exist and differ; others are 'DIFF > 0.1%' (with the tolerance given) if
    they are further apart than that, either way; else 'OK', so also if a value is missing or the
    statement's is 0. ``strict_status`` says 'MISSING SIDE' and 'ZERO BASELINE' for those.
    """
    joined = source.withColumnRenamed("value", "source_value").join(
        statement.withColumnRenamed("value", "statement_value"), [key, "metric"], "full_outer"
    )
    ours, theirs = F.col("source_value"), F.col("statement_value")
    percent = F.try_divide((ours - theirs).cast("decimal(30,4)") * F.lit(100), theirs)
    far = F.abs(ours - theirs) * F.lit(100) > F.abs(theirs) * dec(str(tolerance_percent))
    status = (
        F.when(F.col("metric").isin(*exact), F.when(ours != theirs, F.lit("DIFF")))
        .when(far & (theirs != 0), F.lit(f"DIFF > {tolerance_percent:g}%"))
    )
    status = F.coalesce(status, F.lit("OK"))
    strict = F.when(ours.isNull() | theirs.isNull(), F.lit("MISSING SIDE")).when(theirs == 0, F.lit("ZERO BASELINE"))
    return joined.select(
        key, "metric", "source_value", "statement_value", F.round(percent, 2).cast("decimal(38,2)").alias("diff_pct"),
        status.alias("status"), F.coalesce(strict, status).alias("strict_status"),
    )
