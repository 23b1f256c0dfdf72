"""Stock on hand per item, location and variant, with SKU attributes and barcodes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.lists import ListParam, in_list
from stockroom.operators.ledger import QTY, distinct_entries
from stockroom.operators.revenue import header_lines, signed

STOCK_COLUMNS = (
    "item_no",
    "location_code",
    "variant_code",
    "size",
    "unit_price",
    "color",
    "barcode",
    "description",
    "product_group_code",
)


def stock_on_hand(
    ledger: DataFrame,
    sku: DataFrame,
    barcode: DataFrame,
    items: ListParam | DataFrame,
    locations: ListParam,
    variants: ListParam = None,
    strip: str = "none",
) -> DataFrame:
    """All-time non-zero balance per item, location and variant for the listed keys.

    ``items`` is a list parameter or a DataFrame with an ``item_no`` column.
    ``variants=None`` means every variant; an empty list matches nothing.
    ``strip`` says how list tokens and stored values are trimmed before they
    are compared (see :func:`stockroom.functions.lists.in_list`).

    The ledger is summed per (item, location, variant, SKU) before the
    dimensions are attached, so the joins see one row per balance instead of
    one per movement; the balances are summed again over the attribute keys
    because distinct SKUs can share attributes. A variant with two barcodes
    shows its full quantity on both rows. Sorted by variant, then location.
    """
    cond = in_list("location_code", locations, strip)
    if not isinstance(items, DataFrame):
        cond = cond & in_list("item_no", items, strip)
    if variants is not None:
        cond = cond & in_list("variant_code", variants, strip)
    moves = distinct_entries(ledger, cond, ["item_no", "location_code", "variant_code", "sku", "quantity"])
    balances = moves.groupBy("item_no", "location_code", "variant_code", "sku").agg(
        F.sum("quantity").alias("quantity")
    )
    if isinstance(items, DataFrame):
        # Spark moves this below the sums if the list is small enough to broadcast; otherwise
        # only balances are dealt by item, never the movements of a very frequent one.
        balances = balances.join(items.select("item_no"), "item_no", "left_semi")
    s = sku.select(
        F.col("sku").alias("s_sku"),
        F.col("variant_code").alias("s_variant"),
        "size",
        "unit_price",
        "color",
        "description",
        "product_group_code",
    )
    b = barcode.select(
        F.col("item_no").alias("b_item"), F.col("variant_code").alias("b_variant"), "barcode"
    )
    joined = balances.join(s, balances["sku"] == s["s_sku"], "left").join(
        b, (b["b_variant"] == F.col("s_variant")) & (b["b_item"] == balances["item_no"]), "left"
    )
    return (
        joined.groupBy(*STOCK_COLUMNS)
        .agg(F.sum("quantity").cast(QTY).alias("quantity"))
        .filter(F.col("quantity") != 0)
        .orderBy("variant_code", "location_code")
    )


def sku_price_mismatch(sku: DataFrame, item: DataFrame) -> DataFrame:
    """SKUs whose price differs from their item's price (one side NULL counts as different)."""
    i = item.select("item_no", F.col("unit_price").alias("item_price"))
    return (
        sku.select("sku", "item_no", F.col("unit_price").alias("sku_price"))
        .join(i, "item_no", "inner")
        .filter(~F.col("sku_price").eqNullSafe(F.col("item_price")))
        .select(
            "sku",
            "item_no",
            "sku_price",
            "item_price",
            (F.col("sku_price") - F.col("item_price")).cast("decimal(19,2)").alias("difference"),
        )
    )


def barcode_coverage(sku: DataFrame, barcode: DataFrame) -> DataFrame:
    """Barcode count per item variant known to either the SKU or the barcode table."""
    counts = barcode.groupBy("item_no", "variant_code").agg(F.count(F.lit(1)).alias("barcodes"))
    return (
        sku.select("item_no", "variant_code", "sku")
        .join(counts, ["item_no", "variant_code"], "full")
        .select(
            "item_no",
            "variant_code",
            "sku",
            F.coalesce(F.col("barcodes"), F.lit(0)).cast("bigint").alias("barcodes"),
        )
    )


def sales_against_ledger(header: DataFrame, line: DataFrame, ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Locations, items and months where sales documents and the stock ledger disagree about the units sold.

    Returns count negatively on both sides. Both are summed first and then added
    up together, so a side that is missing counts as 0 without a join.
    """
    within = F.col("posting_date").between(F.lit(first), F.lit(last))
    documents = header_lines(header.where(within), line).select(
        F.col("header_location").alias("location_code"), "item_no", "posting_date", signed("quantity").alias("document"), F.lit(0).alias("posted")
    )
    moves = distinct_entries(ledger, within & (F.col("entry_type") == 1), ["location_code", "item_no", "posting_date", "quantity"])
    posted = moves.select("location_code", "item_no", "posting_date", F.lit(0).alias("document"), (-F.col("quantity")).alias("posted"))
    sums = documents.union(posted).groupBy(
        "location_code", "item_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
    ).agg(F.sum("document").cast(QTY).alias("document_units"), F.sum("posted").cast(QTY).alias("ledger_units"))
    difference = (F.col("document_units") - F.col("ledger_units")).cast(QTY)
    return sums.where("document_units != ledger_units").withColumn("difference", difference)
