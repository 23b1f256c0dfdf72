"""Stock-ledger operators: de-duplication, balances and movement reports.

The ledger export repeats some entries (same ``entry_no``, identical row).
Every report counts an entry once. Row filters are applied *before* the
de-duplication: copies are identical, so they pass or fail a filter
together, and filtering first keeps the de-duplication shuffle small. The
shuffle itself is keyed by ``entry_no``, which spreads even the hottest item
evenly over the tasks; grouping by item afterwards runs on partial aggregates
only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.ledger import is_reporting_location, is_sale, movement_kind

LEDGER_COLUMNS = (
    "entry_no",
    "item_no",
    "variant_code",
    "sku",
    "location_code",
    "posting_date",
    "entry_type",
    "document_type",
    "quantity",
    "entry_timestamp",
)

QTY = "decimal(38,2)"


def distinct_entries(
    ledger: DataFrame, where: Column | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``entry_no`` among the ledger rows passing ``where``, with ``columns``.

    Copies of an entry are identical rows, so de-duplicating the projected
    rows is the same as keeping one row per entry number. Grouping on the
    row itself plans as a hash aggregate with map-side de-duplication;
    keeping "any row per entry number" instead would need a sort-based
    aggregate over the whole ledger.
    """
    rows = ledger if where is None else ledger.filter(where)
    cols = list(dict.fromkeys(["entry_no", *(columns or ledger.columns)]))
    return rows.select(*cols).dropDuplicates()


def reporting_entries(
    ledger: DataFrame, where: Column | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Distinct entries at reporting locations (stores, online, WH31, WH11)."""
    cond = is_reporting_location("location_code")
    return distinct_entries(ledger, cond if where is None else cond & where, columns)


def reporting_locations(ledger: DataFrame) -> DataFrame:
    """Distinct non-null ledger locations that count towards reported stock."""
    return (
        ledger.select("location_code")
        .filter(is_reporting_location("location_code"))
        .distinct()
    )


def negative_balances(ledger: DataFrame) -> DataFrame:
    """Item × variant × location combinations whose all-time balance is below zero."""
    keys = ["item_no", "variant_code", "location_code"]
    moves = distinct_entries(ledger, F.col("location_code").isNotNull(), [*keys, "quantity"])
    return (
        moves.groupBy(*keys)
        .agg(F.sum("quantity").cast(QTY).alias("quantity"))
        .filter(F.col("quantity") < 0)
    )


def movement_by_location(ledger: DataFrame) -> DataFrame:
    """Monthly quantity and entry count per location and movement kind."""
    moves = distinct_entries(
        ledger, columns=["location_code", "posting_date", "entry_type", "document_type", "quantity"]
    )
    return (
        moves.groupBy(
            "location_code",
            F.year("posting_date").alias("year"),
            F.month("posting_date").alias("month"),
            movement_kind().alias("movement"),
        )
        .agg(F.sum("quantity").cast(QTY).alias("quantity"), F.count(F.lit(1)).alias("entries"))
    )


def late_entries(ledger: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per posting month: entries, those written more than ``grace_days`` late, their quantity."""
    moves = distinct_entries(ledger, columns=["posting_date", "entry_timestamp", "quantity"]).withColumn(
        "delay", F.datediff(F.to_date("entry_timestamp"), F.col("posting_date"))
    )
    late = F.col("delay") > grace_days
    return moves.groupBy(
        F.year("posting_date").alias("year"), F.month("posting_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(late, 1)).alias("late"),
        F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0)).cast(QTY).alias("late_quantity"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def dead_stock(
    ledger: DataFrame,
    window: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2024, 6, 30)),
) -> DataFrame:
    """Items holding stock at reporting locations at the end of ``window`` that sold nothing in it.

    ``balance`` counts movements posted up to the window's last day; the last
    sale date looks at every sale row, whenever posted.
    """
    start, end = window
    moves = reporting_entries(
        ledger, columns=["item_no", "posting_date", "entry_type", "document_type", "quantity"]
    )
    sale = is_sale()
    return (
        moves.groupBy("item_no")
        .agg(
            F.sum(F.when(F.col("posting_date") <= F.lit(end), F.col("quantity"))).alias("balance"),
            F.count(F.when(sale & F.col("posting_date").between(F.lit(start), F.lit(end)), 1)).alias("sold"),
            F.max(F.when(sale, F.col("posting_date"))).alias("last_sale_date"),
        )
        .filter((F.col("balance") > 0) & (F.col("sold") == 0))
        .select("item_no", F.col("balance").cast(QTY).alias("balance"), "last_sale_date")
    )


def first_receipt_check(item: DataFrame, ledger: DataFrame) -> DataFrame:
    """Recorded first-receipt date of each item against its earliest purchase receipt."""
    receipts = (
        ledger.filter((F.col("entry_type") == 0) & (F.col("document_type") == 5))
        .groupBy("item_no")
        .agg(F.min("posting_date").alias("ledger_date"))
    )
    card, led = F.col("card_date"), F.col("ledger_date")
    status = (
        F.when(card.isNull() & led.isNull(), "both_missing")
        .when(card.isNull(), "card_missing")
        .when(led.isNull(), "ledger_missing")
        .when(card == led, "match")
        .otherwise("differ")
    )
    return (
        item.select("item_no", F.col("first_receipt_date").alias("card_date"))
        .join(receipts, "item_no", "left")
        .select("item_no", "card_date", "ledger_date", status.alias("status"))
    )


def item_balances(ledger: DataFrame) -> DataFrame:
    """All-time balance per item at reporting locations."""
    moves = reporting_entries(ledger, columns=["item_no", "quantity"])
    return moves.groupBy("item_no").agg(F.sum("quantity").alias("balance"))


def collection_stock(item: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current stock at reporting locations per merchandise collection."""
    members = (
        item.select("item_no", F.explode(F.array_distinct("collections")).alias("collection"))
        .filter(F.col("collection").isNotNull())
    )
    return (
        members.join(item_balances(ledger), "item_no", "left")
        .groupBy("collection")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.coalesce(F.col("balance"), F.lit(0))).cast(QTY).alias("quantity"),
        )
    )


def smallest_entries(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` distinct entries with the smallest ``entry_no``, in that order.

    Finds the cut-off entry number with a per-partition top-k (no shuffle of
    the ledger), widening k only while repeated copies crowd the candidates,
    then reads the entries up to the cut-off, which the scan can skip to.
    """
    k = 2 * n
    while True:
        keys = [r[0] for r in ledger.select("entry_no").filter(F.col("entry_no").isNotNull())
                .orderBy("entry_no").limit(k).collect()]
        distinct = sorted(set(keys))
        if len(distinct) >= n or len(keys) < k:
            break
        k *= 4
    if not distinct:
        return ledger.limit(0)
    cutoff = distinct[min(n, len(distinct)) - 1]
    return (
        distinct_entries(ledger, F.col("entry_no") <= F.lit(cutoff))
        .orderBy("entry_no")
        .select(*LEDGER_COLUMNS)
    )


def stock_rollforward(
    ledger: DataFrame, months: Sequence[tuple[int, int]]
) -> DataFrame:
    """Monthly opening, inflow, outflow and closing per item at reporting locations.

    One row per item and month in which the item has any movement posted
    before the month's end. Closing equals the next month's opening.
    """
    from stockroom.operators.inventory import monthly_movements

    per_month = monthly_movements(ledger, months)
    has_rows = (F.col("n_before") + F.col("n_in")) > 0
    return (
        per_month.filter(has_rows)
        .select(
            "item_no",
            "year",
            "month",
            F.coalesce(F.col("opening"), F.lit(0)).cast(QTY).alias("opening"),
            F.coalesce(F.col("inflow"), F.lit(0)).cast(QTY).alias("inflow"),
            F.coalesce(F.col("outflow"), F.lit(0)).cast(QTY).alias("outflow"),
        )
        .withColumn("closing", (F.col("opening") + F.col("inflow") + F.col("outflow")).cast(QTY))
    )


def weeks_of_cover(ledger: DataFrame, as_of: dt.date, weeks: int = 8) -> DataFrame:
    """Stock on hand per item and reporting location against its recent weekly sales.

    ``stock`` counts movements posted before ``as_of``; ``weekly_sales`` is the
    sold quantity (sales rows, sign flipped) of the ``weeks`` weeks before
    ``as_of`` divided by ``weeks``; ``weeks_of_cover`` = stock / weekly_sales,
    NULL when nothing sold. Only positive stock is listed.
    """
    start = as_of - dt.timedelta(days=7 * weeks)
    moves = reporting_entries(
        ledger,
        F.col("posting_date") < F.lit(as_of),
        ["item_no", "location_code", "posting_date", "entry_type", "document_type", "quantity"],
    )
    recent_sale = is_sale() & (F.col("posting_date") >= F.lit(start))
    g = moves.groupBy("item_no", "location_code").agg(
        F.sum("quantity").cast(QTY).alias("stock"),
        (-F.coalesce(F.sum(F.when(recent_sale, F.col("quantity"))), F.lit(0))).alias("_sold"),
    )
    weekly = F.col("_sold").cast("double") / F.lit(float(weeks))
    return (
        g.filter(F.col("stock") > 0)
        .withColumn("weekly_sales", weekly)
        .withColumn(
            "weeks_of_cover",
            F.when(F.col("weekly_sales") > 0, F.col("stock").cast("double") / F.col("weekly_sales")),
        )
        .drop("_sold")
    )


def season_sell_through(ledger: DataFrame, item: DataFrame) -> DataFrame:
    """Cumulative sell-through of each season's stock per reporting location and month.

    ``received`` is the month's purchase receipts plus inbound transfers,
    ``sold`` the month's sales (sign flipped, returns not netted). The
    ``*_to_date`` columns add up every month of the location and season so
    far, and ``sell_through`` = sold_to_date / received_to_date (NULL while
    nothing was received). One row per location, season and month with a
    receipt or a sale; a NULL season is its own group.

    Movements are summed per item, location and month before the item card is
    joined, so the hot item reaches the join as a handful of monthly rows.
    The running window spans one location's and season's months only.
    """
    inbound = ((F.col("entry_type") == 0) & (F.col("document_type") == 5)) | (
        (F.col("entry_type") == 4) & (F.col("document_type") == 9) & (F.col("quantity") > 0)
    )
    moves = reporting_entries(
        ledger,
        inbound | is_sale(),
        ["item_no", "location_code", "posting_date", "entry_type", "document_type", "quantity"],
    )
    monthly = moves.groupBy(
        "item_no",
        "location_code",
        F.year("posting_date").alias("year"),
        F.month("posting_date").alias("month"),
    ).agg(
        F.coalesce(F.sum(F.when(inbound, F.col("quantity"))), F.lit(0)).alias("received"),
        (-F.coalesce(F.sum(F.when(is_sale(), F.col("quantity"))), F.lit(0))).alias("sold"),
    )
    seasons = item.groupBy("item_no").agg(F.max("season").alias("season"))
    per_season = (
        monthly.join(seasons, "item_no", "left")
        .groupBy("location_code", "season", "year", "month")
        .agg(F.sum("received").cast(QTY).alias("received"), F.sum("sold").cast(QTY).alias("sold"))
    )
    to_date = (
        Window.partitionBy("location_code", "season")
        .orderBy("year", "month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_season.withColumn("received_to_date", F.sum("received").over(to_date).cast(QTY))
        .withColumn("sold_to_date", F.sum("sold").over(to_date).cast(QTY))
        .withColumn(
            "sell_through",
            F.when(
                F.col("received_to_date") > 0,
                F.col("sold_to_date").cast("double") / F.col("received_to_date").cast("double"),
            ),
        )
    )


def category_stock_turnover(ledger: DataFrame, item: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Units sold per item category and month against the month's average stock.

    Stock is taken at reporting locations as in :func:`stock_rollforward`
    (items with any movement posted before the month's end); ``units_sold``
    is the month's sales with the sign flipped; ``turnover`` = units_sold /
    ((opening_stock + closing_stock) / 2), NULL unless that average is
    positive. An item's category comes from its item card; items without a
    card or category form the NULL group.

    Categories are attached to the per-item monthly totals, never to ledger
    rows, so the join and the final grouping are bounded by items × months.
    """
    from stockroom.operators.inventory import monthly_movements

    zero = F.lit(0).cast(QTY)
    per_item = (
        monthly_movements(ledger, months)
        .filter((F.col("n_before") + F.col("n_in")) > 0)
        .select(
            "item_no",
            "year",
            "month",
            F.coalesce("opening", zero).alias("opening"),
            (F.coalesce("opening", zero) + F.coalesce("inflow", zero) + F.coalesce("outflow", zero)).alias("closing"),
            (-F.coalesce("sales", zero)).alias("sold"),
        )
    )
    categories = item.groupBy("item_no").agg(F.max("category_code").alias("category_code"))
    g = (
        per_item.join(categories, "item_no", "left")
        .groupBy("category_code", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("sold").cast(QTY).alias("units_sold"),
            F.sum("opening").cast(QTY).alias("opening_stock"),
            F.sum("closing").cast(QTY).alias("closing_stock"),
        )
    )
    stock_sum = F.col("opening_stock") + F.col("closing_stock")
    return g.withColumn(
        "turnover",
        F.when(stock_sum > 0, F.col("units_sold").cast("double") / (stock_sum.cast("double") / 2)),
    )
