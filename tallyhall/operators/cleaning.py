"""Column and row cleaning steps shared by the landing and silver jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.columns import parse_us_datetime, snake_case


def column_names(headers: Sequence[str], overrides: Mapping[str, str] | None = None) -> list[str]:
    """Snake-case names for ``headers`` (``overrides`` win); fails when two headers collide."""
    overrides = overrides or {}
    names = [overrides.get(h, snake_case(h)) for h in headers]
    seen: dict[str, str] = {}
    for h, n in zip(headers, names):
        if n in seen:
            raise ValueError(f"headers {seen[n]!r} and {h!r} both become {n!r}")
        seen[n] = h
    return names


def normalize_columns(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Rename every column to snake case (lower case, runs of other characters to ``_``)."""
    names = column_names(df.columns, overrides)
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])


def add_lineage(df: DataFrame, source: Column | str | None = None, at: Column | None = None) -> DataFrame:
    """Add ``_source_file`` (a literal, a column, or each row's file name) and ``_ingested_at``
    (the given time, or the time of this load)."""
    if source is None:
        src = F.col("_metadata.file_name")
    elif isinstance(source, str):
        src = F.lit(source)
    else:
        src = source
    return df.withColumns({"_source_file": src, "_ingested_at": at if at is not None else F.current_timestamp()})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; casts stay strict, so an overflowing value fails the job."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse ``M/d/yyyy H:mm`` text columns in place into zone-free timestamps (else null)."""
    return df.withColumns({c: parse_us_datetime(c) for c in cols})


def keep_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """An allow-list: only the named columns go on, so a new personal column never leaks."""
    return df.select(*keep)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def valid_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows with both dates present and ``end`` not before ``start`` (equal times are kept)."""
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))


def delivery_delta(actual: str = "days_for_shipping_real", scheduled: str = "days_for_shipment_scheduled") -> Column:
    """Actual minus scheduled shipping days, from the two day counts (null if either is)."""
    return (F.col(actual) - F.col(scheduled)).cast("int")
