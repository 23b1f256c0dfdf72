"""Stock-on-hand and ledger-quality jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.calendar import Month, month_list
from stockroom.operators import availability, stock
from stockroom.operators import ledger as led
from stockroom.operators.forecast import forecast_sales
from stockroom.plans.common import tables


def stock_on_hand_report(
    spark: SparkSession,
    data_dir: str,
    category: str = "10TOP",
    locations: str = "R001,R002,ONLINE,WH31,WH99",
    variants: str | None = None,
) -> DataFrame:
    """Non-zero all-time balance for every item of ``category`` at the listed locations."""
    ledger, sku, barcode, item = tables(
        spark, data_dir, "item_ledger", "sku_card", "item_barcode", "item_card"
    )
    items = item.filter(F.col("category_code") == category).select("item_no")
    return stock.stock_on_hand(ledger, sku, barcode, items, locations, variants)


def stock_on_hand_by_variant(
    spark: SparkSession,
    data_dir: str,
    items: str = "10A00000000, 10A00000000,,",
    locations: str = "R001,ONLINE,WH11",
    variants: str | None = "00S,00M, 01L ,",
) -> DataFrame:
    """Stock on hand for typed item, location and variant lists (tokens trimmed at both ends)."""
    ledger, sku, barcode = tables(spark, data_dir, "item_ledger", "sku_card", "item_barcode")
    return stock.stock_on_hand(ledger, sku, barcode, items, locations, variants, strip="both")


def negative_stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, variant and location combinations with a negative all-time balance."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.negative_balances(ledger)


def monthly_movement_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity moved per location and movement kind."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.movement_by_location(ledger)


def stock_rollforward(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = month_list((2024, 1), (2024, 6))
) -> DataFrame:
    """Monthly opening, inflow, outflow and closing stock per item."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.stock_rollforward(ledger, months)


def dead_stock_items(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """Items with stock at reporting locations and no sale between ``start`` and ``end``."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.dead_stock(ledger, (start, end))


def first_receipt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded first-receipt date against the earliest purchase receipt per item."""
    item, ledger = tables(spark, data_dir, "item_card", "item_ledger")
    return led.first_receipt_check(item, ledger)


def collection_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock at reporting locations per collection."""
    item, ledger = tables(spark, data_dir, "item_card", "item_ledger")
    return led.collection_stock(item, ledger)


def sku_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs priced differently from their item."""
    sku, item = tables(spark, data_dir, "sku_card", "item_card")
    return stock.sku_price_mismatch(sku, item)


def barcode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcode count per item variant."""
    sku, barcode = tables(spark, data_dir, "sku_card", "item_barcode")
    return stock.barcode_coverage(sku, barcode)


def late_ledger_entries(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Entries written more than ``grace_days`` after posting, per posting month."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.late_entries(ledger, grace_days)


def ledger_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct ledger entries by entry number."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.smallest_entries(ledger, n)


def weeks_of_cover(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 7, 1), weeks: int = 8
) -> DataFrame:
    """Weeks of stock cover per item and reporting location at ``as_of``."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return led.weeks_of_cover(ledger, as_of, weeks)


def season_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sell-through per reporting location, season and month."""
    ledger, item = tables(spark, data_dir, "item_ledger", "item_card")
    return led.season_sell_through(ledger, item)


def category_stock_turnover(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = month_list((2024, 1), (2024, 6))
) -> DataFrame:
    """Monthly units sold against average stock per item category, for the first half of 2024."""
    ledger, item = tables(spark, data_dir, "item_ledger", "item_card")
    return led.category_stock_turnover(ledger, item, months)


def stock_age(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Stock per item, location and age of the units left, first in first out."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return availability.stock_by_arrival(ledger, as_of)


def stockout_days(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Days out of stock per item and location, and the longest run of them."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return availability.stockouts(ledger, first, last)


def replenishment_proposal(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 7, 1), sold_since: dt.date = dt.date(2024, 5, 6)
) -> DataFrame:
    """Transfers from the warehouses to the shops that sold more lately than they have left."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return availability.replenishment(ledger, as_of, sold_since)


def broken_size_runs(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Items and colours that a shop still has in some sizes only."""
    ledger, sku = tables(spark, data_dir, "item_ledger", "sku_card")
    return availability.broken_sizes(ledger, sku, as_of)


def sales_stock_reconciliation(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Where sales documents and the stock ledger disagree about the units sold."""
    header, line, ledger = tables(spark, data_dir, "order_header", "order_line", "item_ledger")
    return stock.sales_against_ledger(header, line, ledger, first, last)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    known: Sequence[Month] = month_list((2021, 1), (2024, 3)),
    ahead: Sequence[Month] = month_list((2024, 4), (2024, 6)),
) -> DataFrame:
    """Units each item will sell in the months ahead, beside what it did sell."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return forecast_sales(ledger, known, ahead)
