"""Column profile of a table: type, non-null count and row count, from one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type, non-null count, rows.

    NaN counts as a value (not as NULL).
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column"),
                F.lit(t).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, (c, t) in enumerate(df.dtypes)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column").alias("column"),
        F.col("e.data_type").alias("data_type"),
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("_rows").cast("bigint").alias("rows"),
    )
