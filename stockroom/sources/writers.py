"""Partitioned table writes that replace only the partitions present in the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``.

    Dynamic partition overwrite replaces exactly the partitions that occur in
    ``df`` and leaves every other partition untouched. Files are staged and
    moved into place when the job commits, so a failed write leaves the
    previous partitions readable and unchanged, and rerunning the same write
    gives the same table.
    """
    (
        df.hint("rebalance", *partition_by)  # few files for each partition, large ones split
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
