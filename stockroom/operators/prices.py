"""List prices: one price a day from a list with gaps and overlaps, and sales measured against it.

Of the periods that cover a day, the one that started last applies, then the
one with the highest number. An item's periods are gathered in one array and
turned into runs of equal price that never overlap, so a later join finds at
most one price. (The work grows with the square of the periods that one item
has had.) Sales are summed per item and day before they meet a price:
an item sold very often brings no more rows than it has days and stores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.calendar import Month, months_array
from stockroom.functions.text import starts_with_return
from stockroom.operators.ledger import QTY
from stockroom.operators.revenue import MONEY, header_lines

VALUE = "decimal(38,4)"


def _covers(start: Column, end: Column, day: Column) -> Column:
    """Whether a period (still open if it has no end) covers a day."""
    return (start <= day) & (end.isNull() | (end >= day))


def price_history(prices: DataFrame) -> DataFrame:
    """Each item's price without gaps or overlaps: ``item_no``, ``valid_from``, ``valid_to``, ``unit_price``.

    One row for each longest run of days with one price; ``valid_to`` is NULL if
    the run never ends. Rows without a price, or that end before they start,
    have no effect; days without a price are in no row.
    """
    usable = F.col("unit_price").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    periods = prices.where(usable).groupBy("item_no").agg(
        F.collect_list(F.struct("start_date", "price_no", "end_date", "unit_price")).alias("periods")
    )
    starts = F.transform("periods", lambda p: p["start_date"])
    after = F.transform(F.filter("periods", lambda p: p["end_date"].isNotNull()), lambda p: F.date_add(p["end_date"], 1))

    def price_on(day: Column) -> Column:
        return F.array_max(F.filter("periods", lambda p: _covers(p["start_date"], p["end_date"], day)))["unit_price"]

    days = periods.withColumn("days", F.array_sort(F.array_distinct(F.concat(starts, after))))
    steps = days.select("item_no", F.transform("days", lambda d: F.struct(d.alias("day"), price_on(d).alias("price"))).alias("steps"))
    changed = lambda step, i: (i == 0) | ~step["price"].eqNullSafe(F.get("steps", i - 1)["price"])
    runs = steps.select("item_no", F.filter("steps", changed).alias("runs"))
    dated = F.transform(
        "runs",
        lambda run, i: F.struct(
            run["day"].alias("valid_from"), F.date_sub(F.get("runs", i + 1)["day"], 1).alias("valid_to"), run["price"].alias("unit_price")
        ),
    )
    return runs.select("item_no", F.inline(dated)).where("unit_price is not null")


def month_prices(prices: DataFrame, months: Sequence[Month]) -> DataFrame:
    """The price on the first day of each month: ``item_no``, ``year``, ``month``, ``price``."""
    valid = F.filter(months_array(months), lambda m: _covers(F.col("start_date"), F.col("end_date"), m["start"]))
    listed = prices.where("unit_price is not null").select("item_no", F.explode(valid).alias("m"), F.struct("start_date", "price_no", "unit_price").alias("row"))
    best = listed.groupBy("item_no", "m.year", "m.month").agg(F.max("row").alias("row"))
    return best.select("item_no", "year", "month", F.col("row.unit_price").alias("price"))


def _daily_sales(header: DataFrame, line: DataFrame, *by: str) -> DataFrame:
    """Sold lines summed per item, day and ``by``; returns and lines without a header drop."""
    sold = header_lines(header, line).where(~starts_with_return("document_no"))
    return sold.groupBy("item_no", "posting_date", *by).agg(
        F.sum("quantity").cast(QTY).alias("units"),
        F.sum("amount").cast(MONEY).alias("net"),
        F.sum("amount_including_vat").cast(MONEY).alias("gross"),
        F.count("*").alias("lines"),
    )


def markdown_by_store(header: DataFrame, line: DataFrame, history: DataFrame) -> DataFrame:
    """How far below the day's list price each store sold, per month.

    ``markdown`` is 1 − gross amount / list value, NULL without a list value.
    Lines without a list price only count as ``unpriced_lines``.
    """
    sales = _daily_sales(header, line, "store_no")
    on_day = (sales["item_no"] == history["item_no"]) & _covers(history["valid_from"], history["valid_to"], sales["posting_date"])
    priced = sales.join(history, on_day, "left")
    price = F.col("unit_price")

    def total(value: Column, type_: str) -> Column:
        return F.coalesce(F.sum(F.when(price.isNotNull(), value)), F.lit(0)).cast(type_)

    by_month = priced.groupBy("store_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month")).agg(
        total(F.col("units"), QTY).alias("units"),
        total(F.col("units") * price, VALUE).alias("list_value"),
        total(F.col("gross"), MONEY).alias("gross_amount"),
        F.sum(F.when(price.isNull(), F.col("lines")).otherwise(0)).cast("bigint").alias("unpriced_lines"),
    )
    share = F.col("gross_amount").cast("double") / F.col("list_value").cast("double")
    markdown = F.when(F.col("list_value") != 0, 1 - share)
    return by_month.select("store_no", "year", "month", "units", "list_value", "gross_amount", markdown.alias("markdown"), "unpriced_lines")


def price_changes(history: DataFrame) -> DataFrame:
    """Days on which an item's price differs from that of the day before, both days having one."""
    before = Window.partitionBy("item_no").orderBy("valid_from")
    runs = history.select(
        "item_no",
        F.col("valid_from").alias("change_date"),
        F.lag("unit_price").over(before).alias("old_price"),
        F.col("unit_price").alias("new_price"),
        F.lag("valid_to").over(before).alias("last_day"),
    )
    return runs.where(F.col("last_day") == F.date_sub("change_date", 1)).drop("last_day")


def change_effects(header: DataFrame, line: DataFrame, history: DataFrame, first: dt.date, last: dt.date, days: int = 28) -> DataFrame:
    """Units and net revenue of each item in the ``days`` before and from every price change from ``first`` to ``last``."""
    changes = price_changes(history).where(F.col("change_date").between(F.lit(first), F.lit(last)))
    sales = _daily_sales(header, line).withColumnRenamed("item_no", "sold_item")
    from_change = F.datediff("posting_date", "change_date")
    near = changes.join(sales, (F.col("item_no") == F.col("sold_item")) & (from_change >= -days) & (from_change < days), "left")

    def total(value: str, when: Column, type_: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(type_)

    return near.groupBy("item_no", "change_date", "old_price", "new_price").agg(
        total("units", from_change < 0, QTY).alias("units_before"),
        total("units", from_change >= 0, QTY).alias("units_after"),
        total("net", from_change < 0, MONEY).alias("revenue_before"),
        total("net", from_change >= 0, MONEY).alias("revenue_after"),
    )
