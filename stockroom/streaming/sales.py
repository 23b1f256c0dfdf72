"""Sales streams: live store revenue, documents that wait for their posting, and web order totals for RFM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import customers as cu
from stockroom.operators.revenue import posted_flags, signed
from stockroom.sources.tables import read_table
from stockroom.storage import job_path
from stockroom.streaming.common import BATCH, keyed_upsert, read_keyed, run_to_end, stream_table, table_ddl

STATE_VERSION = "v1"


def _paths(spark: SparkSession, job: str, source_dir: str) -> tuple[str, str]:
    base = job_path(spark, job, source_dir, STATE_VERSION)
    return f"{base}/table", f"{base}/checkpoint"


def live_revenue(
    spark: SparkSession,
    source_dir: str,
    header_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Net and gross revenue per store and posting date from streamed order lines.

    The stream keeps totals per document, and headers are joined when the result
    is read, so a line that comes before its header counts once the header is
    there. A repeated (document, line) counts once; returns are subtracted.
    """
    table, checkpoint = _paths(spark, "live_revenue_by_document", source_dir)
    header = read_table(spark, header_dir or source_dir, "order_header").select(
        "document_no", "store_no", "posting_date"
    )
    lines = stream_table(spark, source_dir, "order_line", pattern).dropDuplicates(["document_no", "line_no"])
    keys = ("document_no",)
    revenue = (
        lines.groupBy(*keys)
        .agg(
            F.sum(signed("amount")).cast("decimal(38,2)").alias("net_amount"),
            F.sum(signed("amount_including_vat")).cast("decimal(38,2)").alias("gross_amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    query = (
        revenue.writeStream.foreachBatch(keyed_upsert(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    ddl = "document_no string, net_amount decimal(38,2), gross_amount decimal(38,2), line_count bigint"
    documents = read_keyed(spark, table, keys, (*keys, "net_amount", "gross_amount", "line_count"), ddl)
    total = lambda c, kind: F.sum(c).cast(kind).alias(c)
    return documents.join(header, "document_no").groupBy("store_no", "posting_date").agg(
        total("net_amount", "decimal(38,2)"), total("gross_amount", "decimal(38,2)"), total("line_count", "bigint")
    )


def live_unposted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and return documents without an invoice or credit memo yet, with their lines and net amount.

    Headers, lines, invoices and memos are four streams that may arrive in any order
    and stop at any time. Each keeps its own table: lines as totals per document, the
    others as they come. Which documents still wait is worked out when the list is read.
    """
    ddl = {name: table_ddl(name) for name in ("order_header", "posted_invoice", "posted_credit_memo")}
    ddl["order_line"] = "document_no string, lines bigint, net_amount decimal(38,2)"
    stored, queries = {}, []
    for name, columns in ddl.items():
        rows = stream_table(spark, source_dir, name, expected=False)
        if name == "order_line":
            net = F.sum(signed("amount")).cast("decimal(38,2)").alias("net_amount")
            rows = rows.groupBy("document_no").agg(F.count("*").alias("lines"), net)
        table, checkpoint = _paths(spark, f"unposted_{name}", source_dir)
        # A table that nothing has reached yet is empty.
        keyed_upsert(table)(spark.createDataFrame([], columns), -1)
        writer = rows.writeStream.foreachBatch(keyed_upsert(table)).option("checkpointLocation", checkpoint)
        queries.append(writer.outputMode("update").trigger(availableNow=True).start())
        stored[name] = table
    for query in queries:
        run_to_end(query)

    header, invoice, memo = (
        spark.read.schema(f"{ddl[name]}, {BATCH} bigint").parquet(stored[name]).drop(BATCH)
        for name in ("order_header", "posted_invoice", "posted_credit_memo")
    )
    waiting = posted_flags(header.dropDuplicates(["document_no"]), invoice, memo).where(~F.col("posted"))
    totals = read_keyed(spark, stored["order_line"], ["document_no"], ["document_no", "lines", "net_amount"], ddl["order_line"])
    return waiting.join(totals, "document_no", "left").select(
        "document_no", "store_no", "posting_date", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("net_amount", F.lit(0).cast("decimal(38,2)")).alias("net_amount"),
    )


def streamed_order_totals(
    spark: SparkSession, source_dir: str, pattern: str | None = None
) -> DataFrame:
    """Order totals kept current from streamed web order lines (a repeated row id counts once)."""
    table, checkpoint = _paths(spark, "web_order_totals", source_dir)
    keys = ("order_id", "order_date", "customer_id")
    lines = stream_table(spark, source_dir, "web_order_line", pattern).dropDuplicates(["row_id"])
    totals = cu.order_totals(lines)
    query = (
        totals.writeStream.foreachBatch(keyed_upsert(table))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    ddl = "order_id string, order_date timestamp_ntz, customer_id string, sales double"
    return read_keyed(spark, table, keys, (*keys, "sales"), ddl)


def live_rfm_values(
    spark: SparkSession,
    source_dir: str,
    returns_dir: str | None = None,
    as_of: dt.date = dt.date(2017, 12, 31),
    pattern: str | None = None,
) -> DataFrame:
    """Recency, frequency and monetary per customer over the streamed order totals."""
    totals = streamed_order_totals(spark, source_dir, pattern)
    returns = read_table(spark, returns_dir or source_dir, "web_return")
    return cu.rfm_values(cu.exclude_returns(totals, returns), as_of)
