"""What the stock ledger says about availability: age of the units left, days out of stock, refills.

Every report first sums the ledger per item, place and (where days matter) day,
with partial sums before the shuffle. What follows works on one row or one short
array for each item and place, so no task ever holds an item's movements.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.ageing import AGE_BOUNDS, AGE_LABELS
from stockroom.functions.ledger import is_sale, is_shop
from stockroom.operators.ledger import QTY, distinct_entries, reporting_entries


def stock_by_arrival(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Stock on hand per item, location and age of its units, if units that came first leave first.

    A positive balance then consists of the latest arrivals. The age classes are
    ranges of days, so the arrivals of each class are all that is needed: the
    newest class fills the balance first, the last class reached only in part.
    """
    moves = reporting_entries(ledger, F.col("posting_date") < F.lit(as_of), ["item_no", "location_code", "posting_date", "quantity"])
    quantity, days = F.col("quantity"), F.datediff(F.lit(as_of), F.col("posting_date"))
    newest_first = list(zip(AGE_LABELS[1:], AGE_BOUNDS))[::-1]
    arrived, upper = [], None
    for i, (_, bound) in enumerate(newest_first):
        upper = newest_first[i + 1][1] if i + 1 < len(newest_first) else None
        within = (days > bound) & (days <= upper) if upper else days > bound
        arrived.append(F.coalesce(F.sum(F.when((quantity > 0) & within, quantity)), F.lit(0)).cast(QTY).alias(f"arrived_{i}"))
    totals = moves.groupBy("item_no", "location_code").agg(F.sum("quantity").cast(QTY).alias("balance"), *arrived)
    left, layers = F.col("balance"), []
    for i, (label, _) in enumerate(newest_first):
        layers.append(F.struct(F.lit(label).alias("item_age"), F.least(F.col(f"arrived_{i}"), left).cast(QTY).alias("quantity")))
        left = (left - F.col(f"arrived_{i}")).cast(QTY)
    return totals.where("balance > 0").select("item_no", "location_code", F.inline(F.array(*layers))).where("quantity > 0")


def stockouts(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days from ``first`` to ``last`` on which each item was out of stock at each location.

    Stock is constant between postings, so days are counted from the intervals
    between them, never listed. A pair counts from the day of its first posting.
    """
    moves = reporting_entries(ledger, F.col("posting_date") <= F.lit(last), ["item_no", "location_code", "posting_date", "quantity"])
    pair = ["item_no", "location_code"]
    daily = moves.groupBy(*pair, F.greatest("posting_date", F.lit(first)).alias("day")).agg(F.sum("quantity").cast(QTY).alias("net"))
    postings = daily.groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("day", "net"))).alias("postings"))
    zero = F.lit(0)
    start = F.struct(F.lit(0).cast(QTY).alias("stock"), zero.alias("out"), zero.alias("run"), zero.alias("longest"))
    # Each posting with the number of days until the next one.
    spans = F.transform(
        "postings",
        lambda p, i: F.struct(p["net"].alias("net"), F.datediff(F.coalesce(F.get("postings", i + 1)["day"], F.lit(last + dt.timedelta(1))), p["day"]).alias("days")),
    )

    def step(seen: Column, span: Column) -> Column:
        stock = (seen["stock"] + span["net"]).cast(QTY)
        out = F.when(stock <= 0, span["days"]).otherwise(0)
        run = F.when(stock <= 0, seen["run"] + span["days"]).otherwise(0)
        return F.struct(stock.alias("stock"), (seen["out"] + out).alias("out"), run.alias("run"), F.greatest(seen["longest"], run).alias("longest"))

    days = F.datediff(F.lit(last), F.get("postings", 0)["day"]) + 1
    seen = postings.withColumn("spans", spans).select(*pair, days.alias("days"), F.aggregate("spans", start, step).alias("s"))
    return seen.select(
        *pair,
        "days",
        F.col("s.out").alias("out_days"),
        F.col("s.longest").alias("longest_out"),
        (F.col("s.stock") <= 0).alias("out_at_end"),
        (1 - F.col("s.out") / F.col("days")).alias("in_stock_share"),
    )


def replenishment(ledger: DataFrame, as_of: dt.date, sold_since: dt.date, warehouses: Sequence[str] = ("WH31", "WH11")) -> DataFrame:
    """Which shops get the warehouses' stock of each variant.

    A shop needs what it sold since ``sold_since`` less what it has. The largest
    need is filled first, equal ones by location, until the supply is used up.
    Only a variant's shops are ranked together, never its movements.
    """
    place = F.col("location_code")
    moves = distinct_entries(
        ledger,
        (F.col("posting_date") < F.lit(as_of)) & (is_shop() | place.isin(*warehouses)),
        ["item_no", "variant_code", "location_code", "posting_date", "entry_type", "document_type", "quantity"],
    )
    sale = is_sale() & (F.col("posting_date") >= F.lit(sold_since))
    variant = ["item_no", "variant_code"]
    stock = moves.groupBy(*variant, "location_code").agg(
        F.sum("quantity").cast(QTY).alias("stock"),
        (-F.coalesce(F.sum(F.when(sale, F.col("quantity"))), F.lit(0))).cast(QTY).alias("sold"),
    )
    need = F.when(place.isin(*warehouses), F.lit(0)).otherwise(F.greatest(F.col("sold") - F.greatest("stock", F.lit(0)), F.lit(0)))
    needs = stock.withColumn("need", need.cast(QTY))
    together = Window.partitionBy(*variant)
    before = together.orderBy(F.desc("need"), "location_code").rowsBetween(Window.unboundedPreceding, -1)
    supply = F.greatest(F.coalesce(F.sum(F.when(place.isin(*warehouses), F.col("stock"))).over(together), F.lit(0)), F.lit(0))
    left = supply - F.coalesce(F.sum("need").over(before), F.lit(0))
    ranked = needs.withColumn("transfer", F.greatest(F.least("need", left), F.lit(0)).cast(QTY))
    return ranked.where("need > 0").select(*variant, "location_code", "sold", "stock", "need", "transfer")


def broken_sizes(ledger: DataFrame, sku: DataFrame, as_of: dt.date) -> DataFrame:
    """Items and colours that a shop has in some of their sizes but not in all."""
    moves = distinct_entries(ledger, (F.col("posting_date") < F.lit(as_of)) & is_shop(), ["item_no", "variant_code", "location_code", "quantity"])
    stock = moves.groupBy("item_no", "variant_code", "location_code").agg(F.sum("quantity").alias("stock")).where("stock > 0")
    sized = sku.where("color is not null and size is not null").select("item_no", "variant_code", "color", "size")
    runs = sized.groupBy("item_no", "color").agg(F.collect_set("size").alias("run"))
    held = stock.join(sized, ["item_no", "variant_code"]).groupBy("item_no", "color", "location_code").agg(F.collect_set("size").alias("held"))
    return held.join(runs, ["item_no", "color"]).where(F.size("held") < F.size("run")).select(
        "item_no",
        "color",
        "location_code",
        F.size("run").alias("sizes"),
        F.size("held").alias("in_stock"),
        F.array_sort(F.array_except("run", "held")).alias("missing"),
    )
