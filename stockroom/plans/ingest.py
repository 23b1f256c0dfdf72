"""Ingest jobs: raw exports into clean, partitioned, idempotently merged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.ledger import LEDGER_COLUMNS
from stockroom.plans.common import tables
from stockroom.sources.ingest import drop_copies, merge_partitions, read_merged, split_valid, write_quarantine
from stockroom.storage import job_path

WEB_COLUMNS = ("row_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "discount", "sales")
LINE_COLUMNS = (
    "document_no", "line_no", "item_no", "variant_code", "category_code", "quantity", "amount",
    "amount_including_vat", "line_discount_amount",
)
HEADER_COLUMNS = ("document_no", "store_no", "location_code", "posting_date", "external_document_no", "web_order_id")


def ingest_ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the ledger export: one row per entry, invalid rows quarantined, stored by posting month.

    Rows without location or SKU, or with zero quantity, are quarantined
    (as are rows lacking the entry number or posting date the table is keyed
    and partitioned by). Returns the stored clean ledger.
    """
    (raw,) = tables(spark, data_dir, "item_ledger")
    base = target or job_path(spark, "ledger_ingest", data_dir)
    rows = drop_copies(raw.select(*LEDGER_COLUMNS))
    clean, bad = split_valid(
        rows,
        [
            ("missing_entry_no", F.col("entry_no").isNull()),
            ("missing_posting_date", F.col("posting_date").isNull()),
            ("missing_location", F.col("location_code").isNull()),
            ("missing_sku", F.col("sku").isNull()),
            ("zero_quantity", F.col("quantity") == 0),
        ],
    )
    write_quarantine(bad, f"{base}/quarantine", data_dir)
    dated = clean.withColumn("year", F.year("posting_date")).withColumn("month", F.month("posting_date"))
    merge_partitions(spark, f"{base}/clean", dated, ["entry_no"], ["year", "month"])
    return read_merged(f"{base}/clean", dated, ["entry_no"]).select(
        *LEDGER_COLUMNS, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")
    )


def ingest_web_orders(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load web order lines: unusable rows quarantined, clean lines stored by order year."""
    (raw,) = tables(spark, data_dir, "web_order_line")
    base = target or job_path(spark, "web_orders_ingest", data_dir)
    clean, bad = split_valid(
        raw.select(*WEB_COLUMNS),
        [
            ("missing_row_id", F.col("row_id").isNull()),
            ("missing_order_date", F.col("order_date").isNull()),
            ("missing_customer", F.col("customer_id").isNull() | (F.trim("customer_id") == "")),
            ("missing_sales", F.col("sales").isNull() | F.isnan("sales")),
            ("non_positive_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ],
    )
    write_quarantine(bad, f"{base}/quarantine", data_dir)
    dated = clean.withColumn("order_year", F.year("order_date"))
    merge_partitions(spark, f"{base}/clean", dated, ["row_id"], ["order_year"])
    return read_merged(f"{base}/clean", dated, ["row_id"]).select(
        *WEB_COLUMNS, F.col("order_year").cast("int").alias("order_year")
    )


def ingest_sales_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load sales headers and lines; merge headers by document and lines by document and line.

    Lines whose document has no header (neither stored nor in this export)
    are quarantined. Both tables are stored by posting month of the header. If a
    reloaded header has moved to another month, the lines of this export follow
    it; stored lines that the export lacks stay where they are. Returns the
    stored lines with their header's store, location and posting date.
    """
    header, line = tables(spark, data_dir, "order_header", "order_line")
    base = target or job_path(spark, "sales_documents_ingest", data_dir)
    h_path, l_path = f"{base}/headers", f"{base}/lines"

    h_clean, h_bad = split_valid(
        header.select(*HEADER_COLUMNS),
        [
            ("missing_document_no", F.col("document_no").isNull()),
            ("missing_posting_date", F.col("posting_date").isNull()),
        ],
    )
    write_quarantine(h_bad, f"{base}/quarantine_headers", data_dir)
    h_dated = h_clean.withColumn("year", F.year("posting_date")).withColumn("month", F.month("posting_date"))
    merge_partitions(spark, h_path, h_dated, ["document_no"], ["year", "month"])
    stored_h = read_merged(h_path, h_dated, ["document_no"]).select("document_no", "year", "month")

    lines = drop_copies(line.select(*LINE_COLUMNS))
    placed = lines.join(stored_h, "document_no", "left")
    l_clean, l_bad = split_valid(placed, [("no_header", F.col("year").isNull())])
    write_quarantine(l_bad.select(*LINE_COLUMNS, "reason"), f"{base}/quarantine_lines", data_dir)
    merge_partitions(spark, l_path, l_clean, ["document_no", "line_no"], ["year", "month"])

    stored_lines = read_merged(l_path, l_clean, ["document_no"]).select(*LINE_COLUMNS)
    headers = read_merged(h_path, h_dated, ["document_no"]).select("document_no", "store_no", "location_code", "posting_date")
    return stored_lines.join(headers, "document_no", "inner")
