"""Output order where a report promises one, and results that do not depend on partitioning."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.operators import revenue as rv
from stockroom.operators.inventory import MEASURES
from stockroom.plans import customers, inventory, revenue, stock
from stockroom.sources.tables import TABLES


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_stock_on_hand_is_sorted_by_variant_then_location(spark, sf001):
    rows = stock.stock_on_hand_report(spark, sf001).collect()
    keys = [("" if r.variant_code is None else r.variant_code, "" if r.location_code is None else r.location_code) for r in rows]
    assert rows and keys == sorted(keys)


def test_item_history_order(spark, sf001):
    rows = inventory.history_of_item(spark, sf001).collect()
    months = [r.month for r in rows]
    assert rows and months == sorted(months)


def test_age_report_order(spark, sf001):
    rows = inventory.age_report(spark, sf001).collect()
    keys = [(r.month, r.item_age, r.first_receipt_date, r.item_no, MEASURES.index(r.measure_name)) for r in rows]
    assert len({k[:2] for k in keys}) > 3 and keys == sorted(keys)


def test_segment_summary_largest_first(spark, sf001):
    counts = [r.cust_count for r in customers.segment_summary(spark, sf001).collect()]
    assert counts and counts == sorted(counts, reverse=True)


def test_ledger_preview_order(spark, sf001):
    nos = [r.entry_no for r in stock.ledger_preview(spark, sf001).collect()]
    assert len(nos) == 10 and nos == sorted(set(nos))


@pytest.mark.parametrize(
    "job",
    [inventory.monthly_inventory, revenue.revenue_report, customers.rfm_scores, stock.stock_rollforward,
     revenue.top_items_by_store],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(_key, job(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(_key, job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_no_single_partition_exchange_over_fact_or_customer_rows(spark, sf001):
    for df in (inventory.monthly_inventory(spark, sf001), customers.rfm_scores(spark, sf001),
               revenue.revenue_report(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def _report(mode):
    return lambda store, header, line, item, sku, invoice, memo: rv.revenue_report(
        store, header, line, item, sku, invoice, memo, "x", "x", mode
    )


@pytest.mark.parametrize(
    "report",
    [
        pytest.param(_report("All"), id="revenue_report"),
        pytest.param(_report("Posted"), id="revenue_report_posted"),
        pytest.param(_report("NonePosted"), id="revenue_report_unposted"),
        pytest.param(lambda store, header, line, item, sku, *_: rv.store_sales_lines(header, line, store, item, sku), id="store_sales_lines"),
        pytest.param(lambda store, header, line, item, sku, *_: rv.orphan_sales_lines(header, line, item, sku), id="orphan_sales_lines"),
    ],
)
def test_sales_lines_are_not_sorted_to_join_them(spark, report):
    value = {"string": "x", "date": dt.date(2024, 1, 1), "int": 1, "array<string>": ["x"]}
    names = ("store_location", "order_header", "order_line", "item_card", "sku_card", "posted_invoice", "posted_credit_memo")
    store, *others = [
        spark.createDataFrame(
            [tuple(value.get(t, Decimal(1)) for t in TABLES[n].values())], ", ".join(f"{c} {t}" for c, t in TABLES[n].items())
        )
        for n in names
    ]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
        plan = report(F.broadcast(store), *others)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan
    assert not re.search(r"SortMergeJoin \[(document_no|.*dealt)", plan)
