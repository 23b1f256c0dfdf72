"""Sales forecasts that choose their own memory by a back-test.

An item's forecast is the weighted mean of its monthly sales since the first one,
each month counting ``decay`` times as much as the next. Which decay fits is found
by forecasting earlier quarters from what was known then, over all items. An item's
months are one short array, so a forecast needs no window and no second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.calendar import Month, month_start, months_array, next_month_start
from stockroom.functions.ledger import is_sale
from stockroom.operators.ledger import QTY, reporting_entries

DECAYS = (0.0, 0.3, 0.5, 0.65, 0.8, 0.9, 1.0)


def _level(units: Column, upto: int, decay: float) -> Column:
    """Weighted mean of the first ``upto`` months, from the first one with a sale; NULL before it."""
    known = F.slice(units, 1, upto)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"))

    def step(seen: Column, month: Column) -> Column:
        unsold = month.isNull() & (seen["weight"] == 0)
        weight = F.when(unsold, F.lit(0.0)).otherwise(seen["weight"] * decay + 1.0)
        return F.struct((seen["total"] * decay + F.coalesce(month, F.lit(0.0))).alias("total"), weight.alias("weight"))

    mean = F.aggregate(known, start, step, lambda seen: F.when(seen["weight"] > 0, seen["total"] / seen["weight"]))
    return F.greatest(mean, F.lit(0.0))


def best_decay(history: DataFrame, months: int, horizon: int, tests: int = 3) -> float:
    """The decay whose forecasts of the last ``tests`` periods of ``horizon`` months were off by the fewest units.

    ``history`` has an array ``units`` of ``months`` months; one row of sums reaches the driver.
    """
    errors = []
    for decay in DECAYS:
        off = F.lit(0.0)
        for cut in range(months - horizon * tests, months, horizon):
            if cut > 0:
                level = _level(F.col("units"), cut, decay)
                actual = F.slice("units", cut + 1, horizon)
                missed = F.aggregate(actual, F.lit(0.0), lambda seen, x: seen + F.abs(F.coalesce(x, F.lit(0.0)) - level))
                off = off + F.coalesce(missed, F.lit(0.0))
        errors.append(F.sum(off).alias(str(decay)))
    found = history.agg(*errors).first()
    return min(DECAYS, key=lambda d: (found[str(d)] or 0.0, d))


def forecast_sales(ledger: DataFrame, known: Sequence[Month], ahead: Sequence[Month]) -> DataFrame:
    """Units of every item that will sell in each month of ``ahead``, from its sales up to the end of ``known``.

    ``known`` and ``ahead`` are neighbouring ranges of months. ``actual`` is what
    did sell, as far as the ledger goes; it has no influence on the forecast.
    """
    start = F.lit(month_start(ahead[0]))
    wanted = is_sale() & (F.col("posting_date") < F.lit(next_month_start(ahead[-1])))
    sales = reporting_entries(ledger, wanted, ["item_no", "posting_date", "entry_type", "document_type", "quantity"])
    month = F.greatest(F.trunc("posting_date", "month"), F.lit(month_start(known[0])))
    monthly = sales.groupBy("item_no", month.alias("month")).agg((-F.sum("quantity")).cast(QTY).alias("units"))
    items = monthly.groupBy("item_no").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"), F.min("month").alias("first"))
    items = items.where(F.col("first") < start)

    units = F.transform(months_array(known), lambda m: F.try_element_at("sold", m["start"]).cast("double"))
    history = items.select("item_no", "sold", units.alias("units"))
    decay = best_decay(history, len(known), len(ahead))
    level = _level(F.col("units"), len(known), decay)
    rows = history.select("item_no", "sold", F.coalesce(level, F.lit(0.0)).alias("forecast"), F.explode(months_array(ahead)).alias("m"))
    actual = F.coalesce(F.try_element_at("sold", F.col("m.start")), F.lit(0)).cast(QTY)
    return rows.select("item_no", "m.year", "m.month", "forecast", actual.alias("actual"))
