"""Landing files: headed CSV exports read with a declared schema, never inferred."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhall.operators.cleaning import add_lineage, normalize_columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "ISO-8859-1",
    header_overrides: Mapping[str, str] | None = None,
    lineage: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV files under ``path`` with a declared schema.

    The header row of every file is checked against the schema's field names, and a malformed
    row fails the load rather than being silently nulled. Columns are renamed to snake case
    (``header_overrides`` win; a collision fails). With ``lineage`` each row gets its file name
    as ``_source_file`` and the load time as ``_ingested_at``.

    Quoted text keeps commas, backslashes and doubled quotes. Text with line breaks needs
    ``multi_line``, with which one task reads a whole file instead of a part of it.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    named = normalize_columns(raw, header_overrides)
    return add_lineage(named) if lineage else named
