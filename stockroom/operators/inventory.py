"""Monthly item × measure stock table and the operators it is made of.

The table has one row per aged item, report month and measure. Its values
come from one scan of the ledger for all months at once:

1. Reporting-location entries posted before the last month's end are
   de-duplicated and summed per item and *period*, where a period is one
   report month or "before the first month".
2. Each item's periods (at most one per month, plus one) are gathered into a
   short array, so the opening stock of every month is a sum over the array
   and no second scan or running window over movements is needed; months in
   which an item did not move still get their opening stock.
3. Aged items are expanded over the months (an item's class is taken on the
   first day of each month) and joined to that per-item array on ``item_no``,
   a join on the key both sides are already partitioned by.

Values follow the ledger rules: no zero fill (an item with no qualifying
movement gets NULL, a sum of exactly 0 stays 0), signs as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.ageing import age_class
from stockroom.functions.calendar import Month, month_start, months_array, next_month_start
from stockroom.functions.ledger import is_other_inflow, is_sale
from stockroom.functions.lists import ListParam, in_list
from stockroom.functions.text import contains_folded
from stockroom.operators.ledger import QTY, reporting_entries

# Measure names of the monthly stock table, in report order: opening stock,
# sales outflow, other inflow, unit retail price, opening stock at retail price.
MEASURES = (
    "Tồn đầu tháng",
    "Tổng xuất bán",
    "Tổng nhập khác",
    "Retail Price",
    "Giá trị tồn by Retail Price",
)
# Gender labels: women's (description mentions the keyword) and men's.
WOMEN, MEN = "Nữ", "Nam"
WOMEN_KEYWORD = "nữ"

VALUE = "decimal(38,4)"
_PRIOR = dt.date(1900, 1, 1)  # stands for "before the first report month"

MONTHLY_SCHEMA = (
    "item_age string, first_receipt_date date, item_no string, season string, category_code string, "
    f"product_group_code string, measure_name string, month int, year int, value {VALUE}, gender string"
)
MONTHLY_COLUMNS = tuple(column.split()[0] for column in MONTHLY_SCHEMA.split(", "))
MONTHLY_KEY = ("item_no", "year", "month", "measure_name")


def item_age(
    item: DataFrame,
    as_of: dt.date | Column,
    category_prefix: str = "10",
    item_prefix: str = "10",
) -> DataFrame:
    """Age class of every item of the current category family with a first-receipt date.

    Rows whose class is NULL (received on or after ``as_of``) are kept.
    """
    return (
        item.filter(F.col("category_code").startswith(category_prefix))
        .filter(F.col("first_receipt_date").isNotNull())
        .select(
            "item_no",
            "first_receipt_date",
            age_class(as_of, item_prefix=item_prefix).alias("item_age"),
        )
    )


def item_gender(item: DataFrame) -> DataFrame:
    """Women's label when the description contains the keyword (any case or normal form)."""
    return item.select("item_no", _gender().alias("gender"))


def _gender() -> Column:
    return F.when(contains_folded("description", WOMEN_KEYWORD), WOMEN).otherwise(MEN)


def aged_items(
    item: DataFrame,
    months: Sequence[Month],
    category_prefix: str = "10",
    item_prefix: str = "10",
) -> DataFrame:
    """Items with a non-NULL age class on the first day of each month, one row per item and month."""
    base = item.filter(F.col("category_code").startswith(category_prefix)).filter(
        F.col("first_receipt_date").isNotNull()
    )
    expanded = base.withColumn("m", F.explode(months_array(months)))
    return (
        expanded.withColumn("item_age", age_class(F.col("m.start"), item_prefix=item_prefix))
        .filter(F.col("item_age").isNotNull())
        .withColumn("year", F.col("m.year"))
        .withColumn("month", F.col("m.month"))
        .withColumn("month_start", F.col("m.start"))
        .drop("m")
    )


def monthly_scaffold(item: DataFrame, months: Sequence[Month]) -> DataFrame:
    """The monthly stock table before values: one row per aged item, month and measure."""
    return aged_items(item, months).select(
        "item_age",
        "first_receipt_date",
        "item_no",
        "season",
        "category_code",
        "product_group_code",
        F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure_name"),
        "month",
        "year",
    )


def period_totals(ledger: DataFrame, months: Sequence[Month], items: DataFrame | None = None) -> DataFrame:
    """Per item, an array of per-period movement totals at reporting locations.

    Periods are the report months plus one period for everything earlier;
    movements after the last report month are not read. ``items`` (``item_no``)
    keeps the listed items: Spark filters the ledger itself if the list is small
    enough to broadcast, and the few totals of each item otherwise.
    """
    first = month_start(months[0])
    end = next_month_start(months[-1])
    moves = reporting_entries(
        ledger,
        F.col("posting_date") < F.lit(end),
        ["item_no", "posting_date", "entry_type", "document_type", "quantity"],
    )
    period = F.when(F.col("posting_date") < F.lit(first), F.lit(_PRIOR)).otherwise(
        F.trunc("posting_date", "month")
    )
    q = F.col("quantity")
    sale, other = is_sale(), is_other_inflow()
    per_period = moves.groupBy("item_no", period.alias("period")).agg(
        F.sum(q).cast(QTY).alias("net"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(sale, q)).cast(QTY).alias("sales"),
        F.sum(F.when(other, q)).cast(QTY).alias("other_in"),
        F.sum(F.when(q > 0, q)).cast(QTY).alias("inflow"),
        F.sum(F.when(q < 0, q)).cast(QTY).alias("outflow"),
    )
    if items is not None:
        per_period = per_period.join(items, "item_no", "left_semi")
    return per_period.groupBy("item_no").agg(
        F.collect_list(
            F.struct("period", "net", "n", "sales", "other_in", "inflow", "outflow")
        ).alias("periods")
    )


def _month_values(periods: Column, start: Column) -> dict[str, Column]:
    before = F.filter(periods, lambda p: p["period"] < start)
    current = F.filter(periods, lambda p: p["period"] == start)
    zero = F.lit(0).cast(QTY)
    n_before = F.aggregate(before, F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"])
    opening = F.aggregate(before, zero, lambda acc, p: (acc + p["net"]).cast(QTY))
    cur = F.get(current, 0)
    return {
        "n_before": F.coalesce(n_before, F.lit(0).cast("bigint")),
        "opening": F.when(n_before > 0, opening),
        "n_in": F.coalesce(cur["n"], F.lit(0).cast("bigint")),
        "sales": cur["sales"],
        "other_in": cur["other_in"],
        "inflow": cur["inflow"],
        "outflow": cur["outflow"],
    }


def monthly_movements(ledger: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Per ledger item and report month: opening stock, sales, other inflow, in/out flows.

    ``opening`` is NULL when nothing was posted before the month; the other
    sums are NULL when nothing qualifying was posted within it.
    """
    per_item = period_totals(ledger, months)
    exploded = per_item.select("item_no", "periods", F.explode(months_array(months)).alias("m"))
    values = _month_values(F.col("periods"), F.col("m.start"))
    return exploded.select(
        "item_no",
        F.col("m.year").alias("year"),
        F.col("m.month").alias("month"),
        *[c.alias(name) for name, c in values.items()],
    )


def opening_stock(ledger: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Quantity at reporting locations posted before each month's first day, per item."""
    return (
        monthly_movements(ledger, months)
        .filter(F.col("n_before") > 0)
        .select("item_no", "year", "month", F.col("opening").cast(QTY).alias("value"))
    )


def sales_outflow(ledger: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Quantity of sales movements (entry 1, document 1 or blank) within each month, per item."""
    return (
        monthly_movements(ledger, months)
        .filter(F.col("sales").isNotNull())
        .select("item_no", "year", "month", F.col("sales").alias("value"))
    )


def other_inflow(ledger: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Quantity of returns, assembly output and positive adjustments within each month, per item."""
    return (
        monthly_movements(ledger, months)
        .filter(F.col("other_in").isNotNull())
        .select("item_no", "year", "month", F.col("other_in").alias("value"))
    )


def retail_price(item: DataFrame, months: Sequence[Month]) -> DataFrame:
    """The item's current unit price repeated for every report month (there is no price history)."""
    return (
        item.filter(F.col("unit_price").isNotNull())
        .select("item_no", "unit_price", F.explode(months_array(months)).alias("m"))
        .select(
            "item_no",
            F.col("m.year").alias("year"),
            F.col("m.month").alias("month"),
            F.col("unit_price").alias("value"),
        )
    )


def highest_sku_price(sku: DataFrame) -> DataFrame:
    """Per item, the highest non-NULL SKU unit price."""
    return sku.groupBy("item_no").agg(F.max("unit_price").alias("sku_price"))


def stock_value(ledger: DataFrame, sku: DataFrame, months: Sequence[Month]) -> DataFrame:
    """The same month's opening stock valued at the item's highest SKU price."""
    return (
        opening_stock(ledger, months)
        .join(highest_sku_price(sku), "item_no", "inner")
        .filter(F.col("sku_price").isNotNull())
        .select(
            "item_no", "year", "month", (F.col("value") * F.col("sku_price")).cast(VALUE).alias("value")
        )
    )


def monthly_inventory_wide(
    item: DataFrame,
    sku: DataFrame,
    ledger: DataFrame,
    months: Sequence[Month],
    items: ListParam | DataFrame = None,
) -> DataFrame:
    """One row per aged item and month with all five measures as columns.

    ``items`` optionally restricts the build to a list of item numbers (the
    filter reaches both the item and the ledger scans) or to the items of a
    DataFrame with an ``item_no`` column (see :func:`period_totals`).
    """
    keep = None
    if isinstance(items, DataFrame):
        keep = items.select("item_no")
        item = item.join(keep, "item_no", "left_semi")
    elif items is not None:
        item = item.filter(in_list("item_no", items))
        ledger = ledger.filter(in_list("item_no", items))
    aged = aged_items(item, months)
    per_item = period_totals(ledger, months, keep)
    joined = aged.join(per_item, "item_no", "left").join(highest_sku_price(sku), "item_no", "left")
    values = _month_values(F.col("periods"), F.col("month_start"))
    opening = values["opening"]
    return joined.select(
        "item_age",
        "first_receipt_date",
        "item_no",
        "season",
        "category_code",
        "product_group_code",
        "month",
        "year",
        _gender().alias("gender"),
        opening.cast(VALUE).alias("opening"),
        values["sales"].cast(VALUE).alias("sales"),
        values["other_in"].cast(VALUE).alias("other_in"),
        F.col("unit_price").cast(VALUE).alias("price"),
        (opening * F.col("sku_price")).cast(VALUE).alias("stock_value"),
    )


def unpivot_measures(wide: DataFrame) -> DataFrame:
    """Turn the five measure columns into (measure_name, value) rows, keeping NULL values."""
    measure_cols = ("opening", "sales", "other_in", "price", "stock_value")
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("measure_name"), F.col(c).alias("value"))
            for name, c in zip(MEASURES, measure_cols)
        ]
    )
    return (
        wide.withColumn("mv", F.explode(pairs))
        .withColumn("measure_name", F.col("mv.measure_name"))
        .withColumn("value", F.col("mv.value"))
        .select(*MONTHLY_COLUMNS)
    )


def monthly_inventory(
    item: DataFrame,
    sku: DataFrame,
    ledger: DataFrame,
    months: Sequence[Month],
    items: ListParam | DataFrame = None,
) -> DataFrame:
    """The filled monthly stock table in long form (one row per item, month and measure)."""
    return unpivot_measures(monthly_inventory_wide(item, sku, ledger, months, items))


def inventory_age_report(
    monthly: DataFrame,
    item: DataFrame,
    categories: ListParam,
    product_groups: ListParam,
    collections: ListParam,
    genders: ListParam,
) -> DataFrame:
    """Rows of the monthly table under four list filters, one per matching collection.

    List tokens are compared with trailing spaces ignored and leading spaces
    kept; blank tokens are ignored. An item in two listed collections (or
    listing one collection twice) appears once per match; items in none drop.
    Sorted by month, age class, first receipt, item and measure.
    """
    measure = F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("measure_name"))
    members = collection_members(item, collections)
    rows = monthly.filter(
        in_list("category_code", categories, "right")
        & in_list("product_group_code", product_groups, "right")
        & in_list("gender", genders, "right")
    )
    return rows.join(members, "item_no", "inner").select(
        "item_age",
        "item_no",
        "season",
        "gender",
        "first_receipt_date",
        "category_code",
        "product_group_code",
        "month",
        "collection",
        "year",
        "measure_name",
        "value",
    ).orderBy("month", "item_age", "first_receipt_date", "item_no", measure)


def collection_members(item: DataFrame, collections: ListParam) -> DataFrame:
    """(item_no, collection) for every listed collection in an item's list, repeats included."""
    return item.select("item_no", F.explode("collections").alias("collection")).filter(
        in_list("collection", collections, "right")
    )


def report_items(
    item: DataFrame,
    categories: ListParam,
    product_groups: ListParam,
    collections: ListParam,
    genders: ListParam,
) -> DataFrame:
    """Items that can appear in the age report: matching category, group, gender and collection."""
    candidates = item.filter(
        in_list("category_code", categories, "right")
        & in_list("product_group_code", product_groups, "right")
        & in_list(_gender(), genders, "right")
    )
    return candidates.join(collection_members(item, collections).select("item_no"), "item_no", "left_semi")


def item_history(monthly: DataFrame, item_no: str) -> DataFrame:
    """All rows of one item, by month and then first receipt (latest first)."""
    return monthly.filter(F.col("item_no") == item_no).orderBy(
        F.col("month").asc(), F.col("first_receipt_date").desc()
    )


def aged_stock_by_class(wide: DataFrame) -> DataFrame:
    """Opening quantity and its retail value per month, age class and category."""
    return wide.groupBy("year", "month", "item_age", "category_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("opening").cast("decimal(38,2)").alias("opening_qty"),
        F.sum("stock_value").cast(VALUE).alias("stock_value"),
    )


def sell_through_by_age_class(wide: DataFrame) -> DataFrame:
    """Share of opening stock sold within the month, per month and age class."""
    agg = wide.groupBy("year", "month", "item_age").agg(
        F.sum("opening").cast("decimal(38,2)").alias("opening"),
        (-F.sum("sales")).cast("decimal(38,2)").alias("sold"),
    )
    return agg.withColumn(
        "sell_through",
        F.when(F.col("opening") > 0, F.col("sold").cast("double") / F.col("opening").cast("double")),
    )


def aged_stock_by_location(ledger: DataFrame, item: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Opening stock per reporting location, month and item age class.

    ``opening_qty`` sums, over the aged items (as in the monthly stock table),
    each item's quantity at the location posted before the month's first day;
    ``items_in_stock`` counts the items whose opening quantity there is not
    zero. Only items with a movement at the location before the month count.

    Movements are summed per item, location and period (before the first
    month, then each month) with partial aggregation; each item-location
    pair's few periods are gathered into an array, so every month's opening
    is an array sum without a join against the month list.
    """
    first = month_start(months[0])
    last = month_start(months[-1])
    moves = reporting_entries(
        ledger, F.col("posting_date") < F.lit(last), ["item_no", "location_code", "posting_date", "quantity"]
    )
    period = F.when(F.col("posting_date") < F.lit(first), F.lit(_PRIOR)).otherwise(
        F.trunc("posting_date", "month")
    )
    pairs = (
        moves.groupBy("item_no", "location_code", period.alias("period"))
        .agg(F.sum("quantity").cast(QTY).alias("net"))
        .groupBy("item_no", "location_code")
        .agg(F.collect_list(F.struct("period", "net")).alias("periods"))
    )
    start = F.col("m.start")
    before = F.filter("periods", lambda p: p["period"] < start)
    openings = (
        pairs.select("item_no", "location_code", "periods", F.explode(months_array(months)).alias("m"))
        .filter(F.size(before) > 0)
        .select(
            "item_no",
            "location_code",
            F.col("m.year").alias("year"),
            F.col("m.month").alias("month"),
            F.aggregate(before, F.lit(0).cast(QTY), lambda acc, p: (acc + p["net"]).cast(QTY)).alias("opening"),
        )
    )
    aged = aged_items(item, months).select("item_no", "year", "month", "item_age")
    return (
        openings.join(aged, ["item_no", "year", "month"], "inner")
        .groupBy("location_code", "year", "month", "item_age")
        .agg(
            F.count(F.when(F.col("opening") != 0, 1)).alias("items_in_stock"),
            F.sum("opening").cast(QTY).alias("opening_qty"),
        )
    )
