"""Input tables: names, column contracts and the reader.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. ``TABLES`` lists the columns each job relies on, with their Spark type
names; :func:`require_columns` checks a DataFrame against it before a job
builds on it, so a renamed or retyped export fails early with a clear message
instead of producing a wrong report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

TABLES: dict[str, dict[str, str]] = {
    "item_card": {
        "item_no": "string",
        "season": "string",
        "category_code": "string",
        "product_group_code": "string",
        "description": "string",
        "unit_price": "decimal(18,2)",
        "first_receipt_date": "date",
        "collections": "array<string>",
    },
    "sku_card": {
        "sku": "string",
        "item_no": "string",
        "variant_code": "string",
        "size": "string",
        "color": "string",
        "description": "string",
        "product_group_code": "string",
        "unit_price": "decimal(18,2)",
    },
    "item_barcode": {"barcode": "string", "item_no": "string", "variant_code": "string"},
    "item_price": {
        "price_no": "bigint",
        "item_no": "string",
        "start_date": "date",
        "end_date": "date",
        "unit_price": "decimal(18,2)",
    },
    "item_ledger": {
        "entry_no": "bigint",
        "item_no": "string",
        "variant_code": "string",
        "sku": "string",
        "location_code": "string",
        "posting_date": "date",
        "entry_type": "int",
        "document_type": "int",
        "quantity": "decimal(18,2)",
        "entry_timestamp": "timestamp_ntz",
    },
    "store_location": {
        "company": "string",
        "store_no": "string",
        "location_code": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "order_header": {
        "document_no": "string",
        "store_no": "string",
        "location_code": "string",
        "posting_date": "date",
        "external_document_no": "string",
        "web_order_id": "string",
    },
    "order_line": {
        "document_no": "string",
        "line_no": "int",
        "item_no": "string",
        "variant_code": "string",
        "category_code": "string",
        "quantity": "decimal(18,2)",
        "amount": "decimal(18,2)",
        "amount_including_vat": "decimal(18,2)",
        "line_discount_amount": "decimal(18,2)",
    },
    "posted_invoice": {"posted_no": "string", "order_no": "string", "posting_date": "date"},
    "posted_credit_memo": {
        "posted_no": "string",
        "return_order_no": "string",
        "external_document_no": "string",
        "posting_date": "date",
    },
    "web_order_line": {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "timestamp_ntz",
        "customer_id": "string",
        "product_id": "string",
        "quantity": "int",
        "discount": "double",
        "sales": "double",
    },
    "web_return": {"order_id": "string", "returned": "string"},
    "rfm_segment": {"segment": "string", "rfm_score": "string"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(
    df: DataFrame,
    columns: Mapping[str, str] | Iterable[str],
    table: str = "input",
) -> DataFrame:
    """Fail unless ``df`` has every listed column (and, for a mapping, that type).

    Decimal columns of any precision and scale are accepted where a decimal is
    expected, since exports differ in declared precision.
    """
    have = dict(df.dtypes)
    wanted = columns.items() if isinstance(columns, Mapping) else ((c, None) for c in columns)
    missing, wrong = [], []
    for name, dtype in wanted:
        if name not in have:
            missing.append(name)
        elif dtype is not None and have[name] != dtype:
            if not (dtype.startswith("decimal") and have[name].startswith("decimal")):
                wrong.append(f"{name} is {have[name]}, expected {dtype}")
    if missing or wrong:
        detail = []
        if missing:
            detail.append("missing " + ", ".join(missing))
        detail.extend(wrong)
        raise ValueError(f"{table}: " + "; ".join(detail))
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one table of a data folder, checking it against ``TABLES``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in TABLES:
        require_columns(df, TABLES[name], name)
    return df
