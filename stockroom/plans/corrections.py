"""Corrections of stored monthly stock tables: new prices and late ledger entries.

Both jobs work out the values that should stand in the table, find those that
differ, and store only the months that hold a difference. These months change
together (see ``sources.months``), so a job may be stopped at any point and run
again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.calendar import Month, month_list, next_month_start
from stockroom.functions.ledger import is_reporting_location
from stockroom.operators import inventory as inv
from stockroom.operators.customers import ntz
from stockroom.operators.merge import update_from
from stockroom.operators.prices import month_prices
from stockroom.plans.common import tables
from stockroom.plans.inventory import BUILD_MONTHS, fill_months, read_monthly, validated_inputs
from stockroom.sources.months import stored_months, write_months
from stockroom.storage import ensure_checkpoint_dir, job_path

CHANGES = (
    f"year int, month int, item_age string, first_receipt_date date, item_no string, measure_name string, "
    f"old_value {inv.VALUE}, new_value {inv.VALUE}, difference {inv.VALUE}"
)


def differences(stored: DataFrame, values: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose value differs from that in ``values`` (the table's key and ``value``), as :data:`CHANGES`."""
    new = values.select(*inv.MONTHLY_KEY, F.col("value").alias("new_value"))
    old = stored.withColumnRenamed("value", "old_value").join(new, list(inv.MONTHLY_KEY))
    zero = F.lit(0).cast(inv.VALUE)
    by = (F.coalesce("new_value", zero) - F.coalesce("old_value", zero)).cast(inv.VALUE)
    changed = old.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).withColumn("difference", by)
    ensure_checkpoint_dir(stored.sparkSession)
    return changed.select(*[c.split()[0] for c in CHANGES.split(", ")]).checkpoint()


def correct_months(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Give the rows of the table at ``path`` the new values in ``changes``; other rows and months stay as stored."""
    months = sorted(tuple(r) for r in changes.select("year", "month").distinct().collect())
    if months:
        write_months(update_from(read_monthly(spark, path, months), changes, inv.MONTHLY_KEY, "value", "new_value"), path, months)


def reprice_monthly_inventory(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Give each month of the stored monthly stock table its own retail price, and value its opening stock at it.

    The price is the one on the first day of the month; items without one keep
    what is stored. Months that are not stored yet are built first. Running it
    again changes nothing. Returns the stored rows of ``months``.
    """
    path = job_path(spark, "monthly_inventory", data_dir)
    if missing := [m for m in months if tuple(m) not in stored_months(spark, path)]:
        fill_months(path, *validated_inputs(spark, data_dir), missing)
    stored = read_monthly(spark, path, months)
    (listed,) = tables(spark, data_dir, "item_price")
    opening, _, _, price, value = inv.MEASURES
    priced = stored.where(F.col("measure_name") == opening).join(month_prices(listed, months), ["item_no", "year", "month"])
    both = [(price, F.col("price")), (value, F.col("value") * F.col("price"))]
    new = F.array(*[F.struct(F.lit(name).alias("measure_name"), v.cast(inv.VALUE).alias("value")) for name, v in both])
    values = priced.select("item_no", "year", "month", F.inline(new))
    correct_months(spark, path, differences(stored, values))
    return read_monthly(spark, path, months)


def restate_inventory(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = month_list((2021, 1), (2024, 4)),
    closed_at: dt.datetime = dt.datetime(2024, 5, 1),
) -> DataFrame:
    """Bring the stored stock history up to date after late ledger entries, and report every figure that changed.

    ``months`` were closed at ``closed_at``: months that are not stored yet are
    first built from the entries written before. A later entry moves its own
    month and every later opening stock of its item, so only items with such
    entries are computed anew, over all months at once. The report is stored
    before the table changes, and a run that finds nothing to change returns the
    last one.
    """
    item, sku, ledger = validated_inputs(spark, data_dir)
    path = job_path(spark, "restated_inventory", data_dir)
    on_time = F.col("entry_timestamp") < ntz(closed_at)
    if missing := [m for m in months if tuple(m) not in stored_months(spark, path)]:
        fill_months(path, item, sku, ledger.where(on_time), missing)
    late = ledger.where(~on_time & is_reporting_location() & (F.col("posting_date") < F.lit(next_month_start(months[-1]))))
    values = inv.monthly_inventory(item, sku, ledger, months, late.select("item_no").distinct())
    changes = differences(read_monthly(spark, path, months), values)
    report = job_path(spark, "restated_inventory_changes", data_dir)
    if not changes.isEmpty():
        changes.write.mode("overwrite").parquet(report)
        correct_months(spark, path, changes)
    else:
        changes.write.mode("ignore").parquet(report)
    measure = F.array_position(F.array(*[F.lit(m) for m in inv.MEASURES]), F.col("measure_name"))
    return spark.read.schema(CHANGES).parquet(report).orderBy("year", "month", "item_age", "first_receipt_date", "item_no", measure)
