"""Revenue jobs over the sales order documents and their posted invoices and credit memos."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import alerts, baskets, prices
from stockroom.operators import revenue as rv
from stockroom.plans.common import tables

REPORT_STORES = "S001,S007,S012,S021,S033,S038,S900,S950"
COMPANY = "RETAILCO"


def store_periods(
    spark: SparkSession, data_dir: str, stores: str = "S001, S007,S012,,S900,S012,S950", company: str = COMPANY
) -> DataFrame:
    """Locations and validity periods of the requested stores."""
    (store,) = tables(spark, data_dir, "store_location")
    return rv.store_periods(store, stores, company)


def store_sales_lines(spark: SparkSession, data_dir: str, company: str = COMPANY) -> DataFrame:
    """Lines posted at a store location of ``company`` within its valid period."""
    store, header, line, item, sku = tables(
        spark, data_dir, "store_location", "order_header", "order_line", "item_card", "sku_card"
    )
    periods = store.filter(F.col("company") == company)
    return rv.store_sales_lines(header, line, periods, item, sku).select(
        "store_no", "document_no", "posting_date", "item_no", "variant_code", "category_code",
        "color", "size", "quantity", "amount", "amount_including_vat", "line_discount_amount",
    )


def signed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with amounts negated on return documents."""
    (line,) = tables(spark, data_dir, "order_line")
    return rv.signed_amounts(line)


def posted_documents(spark: SparkSession, data_dir: str, match_blank: bool = True) -> DataFrame:
    """Posted document number for each order header (NULL when none is found)."""
    header, invoice, memo = tables(spark, data_dir, "order_header", "posted_invoice", "posted_credit_memo")
    return rv.posted_documents(header, invoice, memo, match_blank)


def posted_documents_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted document lookup that never matches on blank references."""
    return posted_documents(spark, data_dir, match_blank=False)


def numeric_external_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit memos with a flag telling whether the external number is numeric."""
    (memo,) = tables(spark, data_dir, "posted_credit_memo")
    return rv.numeric_external_numbers(memo)


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    stores: str = REPORT_STORES,
    company: str = COMPANY,
    invoice_mode: str = "All",
) -> DataFrame:
    """Line-level revenue of the listed stores with the posted document number."""
    store, header, line, item, sku, invoice, memo = tables(
        spark, data_dir, "store_location", "order_header", "order_line", "item_card", "sku_card",
        "posted_invoice", "posted_credit_memo",
    )
    return rv.revenue_report(store, header, line, item, sku, invoice, memo, stores, company, invoice_mode)


def revenue_report_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue report's lines that found a posted invoice or credit memo."""
    return revenue_report(spark, data_dir, invoice_mode="Posted")


def revenue_report_unposted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue report's lines with no posted document yet."""
    return revenue_report(spark, data_dir, invoice_mode="NonePosted")


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, gross and discount revenue per store and month."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.store_monthly_revenue(header, line)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of monthly net revenue."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.category_revenue_share(header, line)


def return_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned share of sold net amount per store."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.return_share_by_store(header, line)


def unposted_orders_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents still without a posted document, per store and month."""
    header, invoice, memo = tables(spark, data_dir, "order_header", "posted_invoice", "posted_credit_memo")
    return rv.unposted_by_store(header, invoice, memo)


def multi_posted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders posted more than once."""
    header, invoice, memo = tables(spark, data_dir, "order_header", "posted_invoice", "posted_credit_memo")
    return rv.multi_posted_orders(header, invoice, memo)


def orphan_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be reported and why."""
    header, line, item, sku = tables(spark, data_dir, "order_header", "order_line", "item_card", "sku_card")
    return rv.orphan_sales_lines(header, line, item, sku)


def headers_outside_store_period(spark: SparkSession, data_dir: str, company: str = COMPANY) -> DataFrame:
    """Sales documents outside every valid period of their own store."""
    header, store = tables(spark, data_dir, "order_header", "store_location")
    return rv.headers_outside_store_period(header, store, company)


def top_items_by_store(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Top items by net revenue per store."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.top_items_by_store(header, line, top)


def approx_distinct_items_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct items sold per store and month."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.distinct_items_by_store(header, line)


def size_mix_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size shares of units sold within each product group."""
    header, line, sku = tables(spark, data_dir, "order_header", "order_line", "sku_card")
    return rv.size_mix_by_group(header, line, sku)


def abc_item_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto (A/B/C) classes of each store's items by net revenue."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return rv.abc_item_classes(header, line)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One list price a day for every item, as runs of days without overlaps."""
    (listed,) = tables(spark, data_dir, "item_price")
    return prices.price_history(listed)


def list_price_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far below the list price of the day each store sold, per month."""
    header, line, listed = tables(spark, data_dir, "order_header", "order_line", "item_price")
    return prices.markdown_by_store(header, line, prices.price_history(listed))


def price_change_effect(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 29), last: dt.date = dt.date(2024, 6, 3)
) -> DataFrame:
    """What each item sold in the four weeks before and after every change of its list price."""
    header, line, listed = tables(spark, data_dir, "order_header", "order_line", "item_price")
    return prices.change_effects(header, line, prices.price_history(listed), first, last)


def bought_together(spark: SparkSession, data_dir: str, least_baskets: int = 3) -> DataFrame:
    """Pairs of items that customers buy together, with how much more often than chance."""
    (line,) = tables(spark, data_dir, "order_line")
    return baskets.bought_together(line, least_baskets)


def store_sales_alerts(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Days on which a store's sales are missing or far from the same weekday's usual."""
    header, line = tables(spark, data_dir, "order_header", "order_line")
    return alerts.unusual_days(header, line, weeks)
