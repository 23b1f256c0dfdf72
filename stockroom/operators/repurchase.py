"""How likely a customer is to order again.

Customers order at a steady pace of their own, and paces differ as a gamma
distribution does. What a customer has ordered so far then gives the chance of no
further order in closed form. The two parameters of the distribution are those
that would have forecast earlier periods best.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.calendar import shift_months

#: Shapes of the distribution of paces, and the days of history that it weighs as much as.
SHAPES = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 4.0)
PRIOR_DAYS = (15.0, 30.0, 60.0, 120.0, 240.0, 480.0, 960.0, 1920.0)


def _chance(orders: Column, days: Column, horizon: int, shape: Column, prior: Column) -> Column:
    """Chance of an order within ``horizon`` days after ``orders`` orders, the first one ``days`` days ago."""
    known = prior + days
    return 1 - F.pow(known / (known + horizon), shape + orders - 1)


def _history(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Customers with an order before ``start``: how many, since when, and whether they ordered before ``end`` again."""
    before = F.col("order_date") < F.lit(start)
    later = F.coalesce(F.max(~before), F.lit(False))
    seen = orders.where(F.col("order_date") < F.lit(end)).groupBy("customer_id").agg(
        F.count_if(before).alias("orders"), F.datediff(F.lit(start), F.min("order_date")).alias("days"), later.alias("bought")
    )
    return seen.where("orders > 0")


def fit_paces(orders: DataFrame, start: dt.date, months: int, tests: int = 3) -> tuple[float, float]:
    """Shape and prior days with the least squared error over the ``tests`` periods before ``start``.

    Customers alike in orders, days and outcome are counted first, so the parameters
    are tried on few rows. One row reaches the driver. Without earlier customers the
    middle of both ranges is taken.
    """
    periods = [(shift_months(start, -months * (i + 1)), shift_months(start, -months * i)) for i in range(tests)]
    alike = None
    for begin, end in periods:
        rows = _history(orders, begin, end).groupBy("orders", "days", "bought").agg(F.count("*").alias("n"))
        rows = rows.withColumn("horizon", F.lit((end - begin).days))
        alike = rows if alike is None else alike.unionByName(rows)
    tried = F.explode(F.array(*[F.struct(F.lit(s).alias("shape"), F.lit(p).alias("prior")) for s, p in product(SHAPES, PRIOR_DAYS)]))
    rows = alike.withColumn("tried", tried)
    chance = _chance(F.col("orders"), F.col("days"), F.col("horizon"), F.col("tried.shape"), F.col("tried.prior"))
    error = F.sum(F.col("n") * F.pow(chance - F.col("bought").cast("int"), F.lit(2)))
    # Sums of doubles may differ in their last digits from run to run.
    best = rows.groupBy("tried").agg(F.round(error, 6).alias("error")).orderBy("error", "tried").first()
    return (best.tried.shape, best.tried.prior) if best else (SHAPES[len(SHAPES) // 2], PRIOR_DAYS[len(PRIOR_DAYS) // 2])


def repurchase_chances(orders: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """The ``probability`` that each customer orders within ``months`` months from ``start``, and whether they ``bought``.

    Only orders before ``start`` have an influence on the probability.
    """
    end = shift_months(start, months)
    shape, prior = fit_paces(orders, start, months)
    chance = _chance(F.col("orders"), F.col("days"), (end - start).days, F.lit(shape), F.lit(prior))
    return _history(orders, start, end).select("customer_id", chance.alias("probability"), "bought")
