"""Spreadsheet-style exports: display headers turned into column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every header and turn each space into ``_``; nothing else changes."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def load_sheet(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    schema: str | None = None,
) -> DataFrame:
    """Load one sheet saved as CSV (header line first) or Parquet, with normalised headers.

    CSV values are read as text unless a ``schema`` is given; no type
    inference runs, so a code list such as ``"555, 554"`` stays exactly as
    written.
    """
    if format == "csv":
        reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
        reader = reader.option("inferSchema", False)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.csv(path)
    else:
        df = spark.read.format(format).load(path)
    return normalize_columns(df)
