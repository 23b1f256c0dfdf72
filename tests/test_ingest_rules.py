"""Ingest: quarantine reasons and keyed replacement by later exports."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.plans import ingest
from stockroom.sources.ingest import drop_copies
from tests.helpers import d, frame


def _export(spark, headers, lines):
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    frame(spark, "order_header", headers).write.parquet(os.path.join(folder, "order_header.parquet"))
    frame(spark, "order_line", lines).write.parquet(os.path.join(folder, "order_line.parquet"))
    return folder


def _line(doc, no, amount):
    return {"document_no": doc, "line_no": no, "item_no": "I", "variant_code": "V", "quantity": Decimal(1),
            "amount": Decimal(amount), "amount_including_vat": Decimal(amount), "line_discount_amount": Decimal(0)}


def test_later_export_replaces_lines_and_moves_headers(spark):
    target = tempfile.mkdtemp(prefix="sales-store-", dir="/tmp")
    first = _export(
        spark,
        [{"document_no": "SO1", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-01-05"),
          "external_document_no": "", "web_order_id": None},
         {"document_no": "SO2", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-01-06"),
          "external_document_no": None, "web_order_id": None}],
        [_line("SO1", 10000, "5"), _line("SO1", 20000, "7"), _line("SO2", 10000, "9"), _line("SO9", 10000, "1"),
         _line("SO1", 10000, "5")],
    )
    got = {(r.document_no, r.line_no): r for r in ingest.ingest_sales_documents(spark, first, target).collect()}
    assert set(got) == {("SO1", 10000), ("SO1", 20000), ("SO2", 10000)}
    again = {(r.document_no, r.line_no): r for r in ingest.ingest_sales_documents(spark, first, target).collect()}
    assert again == got
    quarantined = spark.read.parquet(f"{target}/quarantine_lines").collect()
    assert [(r.document_no, r.reason) for r in quarantined] == [("SO9", "no_header")]

    second = _export(
        spark,
        [{"document_no": "SO1", "store_no": "S2", "location_code": "R2", "posting_date": d("2024-02-01"),
          "external_document_no": "", "web_order_id": None}],
        [_line("SO1", 20000, "8")],
    )
    after = {(r.document_no, r.line_no): r for r in ingest.ingest_sales_documents(spark, second, target).collect()}
    assert set(after) == {("SO1", 10000), ("SO1", 20000), ("SO2", 10000)}
    assert after[("SO1", 20000)].amount == Decimal("8.00")
    assert after[("SO1", 10000)].amount == Decimal("5.00")
    assert {after[("SO1", n)].store_no for n in (10000, 20000)} == {"S2"}
    assert {after[("SO1", n)].posting_date for n in (10000, 20000)} == {d("2024-02-01")}
    headers = spark.read.parquet(f"{target}/headers")
    assert headers.filter(F.col("document_no") == "SO1").count() == 1
    assert headers.filter(F.col("external_document_no") == "").count() == 1
    assert headers.filter(F.col("external_document_no").isNull()).count() == 1


def test_web_order_quarantine_reasons(spark):
    folder = tempfile.mkdtemp(prefix="web-export-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="web-store-", dir="/tmp")
    import datetime as dt

    rows = [
        {"row_id": 1, "order_id": "WO-1", "order_date": dt.datetime(2017, 1, 1), "customer_id": "C1",
         "product_id": "P", "quantity": 1, "discount": 0.0, "sales": 3.5},
        {"row_id": 2, "order_id": "WO-2", "order_date": dt.datetime(2016, 5, 1), "customer_id": " ",
         "product_id": "P", "quantity": 0, "discount": 0.0, "sales": float("nan")},
        {"row_id": 3, "order_id": "WO-3", "order_date": dt.datetime(2016, 5, 1), "customer_id": None,
         "product_id": "P", "quantity": 2, "discount": 0.0, "sales": None},
    ]
    frame(spark, "web_order_line", rows).write.parquet(os.path.join(folder, "web_order_line.parquet"))
    clean = ingest.ingest_web_orders(spark, folder, target).collect()
    assert [(r.row_id, r.order_year) for r in clean] == [(1, 2017)]
    reasons = {r.row_id: r.reason for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert reasons == {2: "missing_customer,missing_sales,non_positive_quantity", 3: "missing_customer,missing_sales"}


def test_copies_are_looked_for_after_rows_are_dealt_out(spark):
    rows = frame(spark, "item_ledger", [{"entry_no": 1}, {"entry_no": 1}, {"entry_no": None}, {"entry_no": 2}])
    once = drop_copies(rows)
    assert sorted(str(r.entry_no) for r in once.collect()) == ["1", "2", "None"]
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")
