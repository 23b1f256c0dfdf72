"""Ledger streams: de-duplicated copy, live stock balances, daily movements.

The ledger export repeats entries and delivers some of them months late.
Each stream keeps every ``entry_no`` it has seen in its state store, so a
repeated entry counts once however late it comes; nothing expires, because
balances never close. (Use the RocksDB state store provider on a cluster:
this state grows with the number of distinct entries.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.ledger import LEDGER_COLUMNS, QTY
from stockroom.storage import job_path
from stockroom.streaming.common import (
    keyed_upsert,
    read_keyed,
    run_to_end,
    stream_table,
    table_ddl,
)

STATE_VERSION = "v1"


def _paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    base = job_path(spark, job, source_dir, STATE_VERSION)
    return f"{base}/table", f"{base}/checkpoint"


def deduplicated_ledger(spark: SparkSession, source_dir: str, pattern: str | None = None) -> DataFrame:
    """Append each ledger entry once to a Parquet table; returns the table after the stream catches up."""
    table, checkpoint = _paths(spark, "ledger_stream", source_dir)
    entries = stream_table(spark, source_dir, "item_ledger", pattern).dropDuplicates(["entry_no"])
    query = (
        entries.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(table_ddl("item_ledger")).parquet(table).select(*LEDGER_COLUMNS)


def live_stock(
    spark: SparkSession, source_dir: str, pattern: str | None = None
) -> DataFrame:
    """Non-zero balance per item, variant and location, maintained from the ledger stream."""
    table, checkpoint = _paths(spark, "live_stock", source_dir)
    keys = ("item_no", "variant_code", "location_code")
    balances = (
        stream_table(spark, source_dir, "item_ledger", pattern)
        .dropDuplicates(["entry_no"])
        .groupBy(*keys)
        .agg(F.sum("quantity").cast(QTY).alias("quantity"))
    )
    query = (
        balances.writeStream.foreachBatch(keyed_upsert(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    ddl = "item_no string, variant_code string, location_code string, quantity decimal(38,2)"
    current = read_keyed(spark, table, keys, (*keys, "quantity"), ddl)
    return current.filter(F.col("quantity") != 0)


def daily_movements(
    spark: SparkSession, source_dir: str, pattern: str | None = None
) -> DataFrame:
    """Daily net quantity and entry count per location and entry type, from the ledger stream."""
    table, checkpoint = _paths(spark, "daily_movements", source_dir)
    keys = ("posting_date", "location_code", "entry_type")
    daily = (
        stream_table(spark, source_dir, "item_ledger", pattern)
        .dropDuplicates(["entry_no"])
        .groupBy(*keys)
        .agg(F.sum("quantity").cast(QTY).alias("quantity"), F.count(F.lit(1)).alias("entries"))
    )
    query = (
        daily.writeStream.foreachBatch(keyed_upsert(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    ddl = "posting_date date, location_code string, entry_type int, quantity decimal(38,2), entries bigint"
    return read_keyed(spark, table, keys, (*keys, "quantity", "entries"), ddl)
