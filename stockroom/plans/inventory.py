"""Inventory jobs: item ageing, the monthly stock table and reports over it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.ageing import age_class
from stockroom.functions.calendar import Month, month_list, months_array
from stockroom.operators import inventory as inv
from stockroom.operators.ledger import reporting_locations
from stockroom.operators.merge import require_unique
from stockroom.plans.common import tables
from stockroom.sources.months import read_months, stored_months, write_months
from stockroom.sources.tables import TABLES, require_columns
from stockroom.storage import ensure_checkpoint_dir, job_path

BUILD_MONTHS = month_list((2024, 1), (2024, 4))
HISTORY_MONTHS = month_list((2021, 1), (2024, 6))

SNAPSHOT = "item_no string, first_receipt_date date, item_age string, year int, month int"


def _inputs(spark: SparkSession, data_dir: str):
    item, sku, ledger = tables(spark, data_dir, "item_card", "sku_card", "item_ledger")
    return item, sku, ledger


def list_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger locations that count towards reported stock."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return reporting_locations(ledger)


def age_items(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Age class of every current-category item on ``as_of``."""
    (item,) = tables(spark, data_dir, "item_card")
    return inv.item_age(item, as_of)


def write_item_age_snapshots(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS
) -> DataFrame:
    """Write one age-class snapshot per month start, replacing only the months run.

    Returns the stored rows of those months.
    """
    (item,) = tables(spark, data_dir, "item_card")
    snap = (
        item.filter(F.col("category_code").startswith("10"))
        .filter(F.col("first_receipt_date").isNotNull())
        .withColumn("m", F.explode(months_array(months)))
        .select(
            "item_no",
            "first_receipt_date",
            age_class(F.col("m.start")).alias("item_age"),
            F.col("m.year").alias("year"),
            F.col("m.month").alias("month"),
        )
    )
    path = job_path(spark, "item_age_snapshot", data_dir)
    write_months(snap, path, months)
    return read_months(spark, path, SNAPSHOT, "item_no", months)


def scaffold(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """The monthly stock table before values are filled."""
    (item,) = tables(spark, data_dir, "item_card")
    return inv.monthly_scaffold(item, months)


def opening_stock(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Opening stock per item and month at reporting locations."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return inv.opening_stock(ledger, months)


def sales_outflow(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Sales quantity per item and month at reporting locations."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return inv.sales_outflow(ledger, months)


def other_inflow(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Non-purchase inflow per item and month at reporting locations."""
    (ledger,) = tables(spark, data_dir, "item_ledger")
    return inv.other_inflow(ledger, months)


def retail_price(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Current retail price repeated for each report month."""
    (item,) = tables(spark, data_dir, "item_card")
    return inv.retail_price(item, months)


def stock_value(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Opening stock valued at the item's highest SKU price."""
    ledger, sku = tables(spark, data_dir, "item_ledger", "sku_card")
    return inv.stock_value(ledger, sku, months)


def gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's or men's label per item."""
    (item,) = tables(spark, data_dir, "item_card")
    return inv.item_gender(item)


def validated_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Item card, SKU card and ledger, with every column a build relies on."""
    item, sku, ledger = _inputs(spark, data_dir)
    require_columns(item, TABLES["item_card"], "item_card")
    require_columns(sku, TABLES["sku_card"], "sku_card")
    require_columns(ledger, TABLES["item_ledger"], "item_ledger")
    return item, sku, ledger


def read_monthly(spark: SparkSession, path: str, months: Sequence[Month] | None = None) -> DataFrame:
    """The monthly stock table stored at ``path``, or some months of it."""
    return read_months(spark, path, inv.MONTHLY_SCHEMA, "measure_name", months)


def fill_months(path: str, item: DataFrame, sku: DataFrame, ledger: DataFrame, months: Sequence[Month], chunk_months: int = 12) -> None:
    """Build ``months`` and store them, a chunk at a time: one ledger scan and one write for each run of months."""
    for i in range(0, len(months), chunk_months):
        for run in _contiguous(months[i : i + chunk_months]):
            write_months(inv.monthly_inventory(item, sku, ledger, run), path, run)


def build_monthly_inventory(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS
) -> DataFrame:
    """Build the monthly stock table for ``months`` and store it by year and month.

    Rerunning a month replaces only that month's partition; a failed run
    leaves the months stored earlier readable and unchanged. Returns the
    stored rows of the months built.
    """
    item, sku, ledger = validated_inputs(spark, data_dir)
    path = job_path(spark, "monthly_inventory", data_dir)
    write_months(inv.monthly_inventory(item, sku, ledger, months), path, months)
    return read_monthly(spark, path, months)


def _only_months(df: DataFrame, months: Sequence[Month]) -> DataFrame:
    by_year: dict[int, list[int]] = {}
    for y, m in months:
        by_year.setdefault(y, []).append(m)
    cond = F.lit(False)
    for y, ms in by_year.items():
        cond = cond | ((F.col("year") == y) & F.col("month").isin(ms))
    return df.filter(cond)


def monthly_inventory(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS
) -> DataFrame:
    """The monthly stock table computed on the fly (not stored)."""
    item, sku, ledger = _inputs(spark, data_dir)
    return inv.monthly_inventory(item, sku, ledger, months)


def backfill_monthly_inventory(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = HISTORY_MONTHS,
    chunk_months: int = 12,
    rebuild: Sequence[Month] = (),
) -> DataFrame:
    """Build the monthly stock table for the whole history, a chunk of months at a time.

    Months already in the stored table are not rebuilt, so a stopped backfill
    resumes where it stopped; ``rebuild`` names stored months to compute anew,
    for instance after late ledger entries. Each chunk is one ledger scan and one
    partitioned write. Returns the stored rows of ``months``.
    """
    item, sku, ledger = validated_inputs(spark, data_dir)
    path = job_path(spark, "monthly_inventory_history", data_dir)
    done = stored_months(spark, path)
    fill_months(path, item, sku, ledger, [m for m in months if tuple(m) not in done or m in rebuild], chunk_months)
    return read_monthly(spark, path, months)


def _contiguous(months: Sequence[Month]) -> list[list[Month]]:
    """Split months into runs of consecutive months (each run is built from one scan)."""
    runs: list[list[Month]] = []
    for m in months:
        if runs:
            y, mo = runs[-1][-1]
            nxt = (y + 1, 1) if mo == 12 else (y, mo + 1)
            if tuple(m) == nxt:
                runs[-1].append(tuple(m))
                continue
        runs.append([tuple(m)])
    return runs


def refresh_inventory_month(
    spark: SparkSession,
    data_dir: str,
    month: Month = (2024, 3),
    months: Sequence[Month] = BUILD_MONTHS,
) -> DataFrame:
    """Recompute one month of the stored monthly table from the current inputs.

    Only that month's partition is replaced; the other months are left as
    stored. The recomputed rows must have one value per (item, year, month,
    measure), otherwise the refresh stops before writing anything. Rerunning
    gives the same table. Those of ``months`` that are not stored yet are built first.
    Returns the whole stored table after the refresh.
    """
    item, sku, ledger = validated_inputs(spark, data_dir)
    path = job_path(spark, "monthly_inventory_refresh", data_dir)
    done = stored_months(spark, path)
    fill_months(path, item, sku, ledger, [m for m in months if tuple(m) not in done])
    ensure_checkpoint_dir(spark)
    fresh = inv.monthly_inventory(item, sku, ledger, [tuple(month)]).checkpoint()
    require_unique(fresh, inv.MONTHLY_KEY, "refreshed month")
    write_months(fresh, path, [month])
    return read_monthly(spark, path)


def age_report(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    month: int = 3,
    categories: str = "10TOP,10BOT",
    product_groups: str = "TSHIRT,JEANS,DRESS, SKIRT",
    collections: str = "BASIC,OFFICE,SUMMER",
    genders: str = "Nữ,Nam",
    months: Sequence[Month] = BUILD_MONTHS,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """Filtered stock report for one year up to a month, by four list filters.

    With ``monthly``, the table that :func:`build_monthly_inventory` stored, the ledger is not read.
    """
    item, sku, ledger = _inputs(spark, data_dir)
    wanted = [m for m in months if m[0] == year and m[1] <= month]
    if not wanted:
        raise ValueError(f"no build month in {year} up to month {month}")
    if monthly is None:
        keep = inv.report_items(item, categories, product_groups, collections, genders).select("item_no")
        monthly = inv.monthly_inventory(item, sku, ledger, wanted, items=keep)
    return inv.inventory_age_report(_only_months(monthly, wanted), item, categories, product_groups, collections, genders)


def history_of_item(
    spark: SparkSession,
    data_dir: str,
    item_no: str = "10A00000000",
    months: Sequence[Month] = BUILD_MONTHS,
    monthly: DataFrame | None = None,
) -> DataFrame:
    """All monthly stock-table rows of one item, from ``monthly`` (the stored table) if it is given."""
    if monthly is None:
        monthly = inv.monthly_inventory(*_inputs(spark, data_dir), months, items=[item_no])
    return inv.item_history(_only_months(monthly, months), item_no)


def aged_stock(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Opening quantity and retail value per month, age class and category."""
    item, sku, ledger = _inputs(spark, data_dir)
    return inv.aged_stock_by_class(inv.monthly_inventory_wide(item, sku, ledger, months))


def sell_through(spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS) -> DataFrame:
    """Share of opening stock sold within each month, per age class."""
    item, sku, ledger = _inputs(spark, data_dir)
    return inv.sell_through_by_age_class(inv.monthly_inventory_wide(item, sku, ledger, months))



def aged_stock_by_location(
    spark: SparkSession, data_dir: str, months: Sequence[Month] = BUILD_MONTHS
) -> DataFrame:
    """Opening stock per reporting location, month and item age class."""
    item, ledger = tables(spark, data_dir, "item_card", "item_ledger")
    return inv.aged_stock_by_location(ledger, item, months)
