"""Helpers shared by the report jobs."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read and check several tables of a data folder."""
    return [read_table(spark, data_dir, n) for n in names]


def read_stored(
    spark: SparkSession, path: str, columns: Sequence[str], int_partitions: Sequence[str] = ()
) -> DataFrame:
    """Read a table written by a job, with partition columns typed and columns in order."""
    df = spark.read.parquet(path)
    for c in int_partitions:
        df = df.withColumn(c, F.col(c).cast("int"))
    return df.select(*columns)


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, for cross-checking."""
    return resources.files("stockroom.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
