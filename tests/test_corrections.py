"""Corrections of stored months, and what storing jobs do when a month or a table is empty."""

import datetime as dt
import glob
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.operators import inventory as inv
from stockroom.plans import corrections, customers, ingest, inventory
from stockroom.plans.common import tables
from stockroom.sources.tables import TABLES
from stockroom.storage import job_path
from tests.helpers import d, frame

OPENING, SALES, INFLOW, PRICE, VALUE = inv.MEASURES


def export(spark, **rows):
    """A folder with every table; those not given are empty."""
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    for table in TABLES:
        frame(spark, table, rows.get(table, [])).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def item(no, **more):
    return {"item_no": no, "category_code": "10TOP", "product_group_code": "JEANS", "unit_price": Decimal(5), "first_receipt_date": d("2021-01-05"), **more}


def entry(no, item_no, day, quantity, written=None, **more):
    written = written or dt.datetime.fromisoformat(day)
    return {"entry_no": no, "item_no": item_no, "variant_code": "V", "sku": "S", "location_code": "R001", "posting_date": d(day), "entry_type": 0,
            "document_type": 5, "quantity": Decimal(quantity), "entry_timestamp": written, **more}


def values(df):
    return {(r.item_no, r.year, r.month, r.measure_name): r.value for r in df.collect()}


def test_rebuilding_a_month_without_rows_empties_it(spark):
    folder = export(spark, item_card=[item("10A")], item_ledger=[entry(1, "10A", "2023-12-01", 3)])
    assert inventory.build_monthly_inventory(spark, folder).count() == 20
    assert inventory.write_item_age_snapshots(spark, folder).count() == 4
    frame(spark, "item_card", [item("10A", category_code="20TOP")]).write.mode("overwrite").parquet(f"{folder}/item_card.parquet")
    assert inventory.build_monthly_inventory(spark, folder).count() == 0
    assert inventory.write_item_age_snapshots(spark, folder).count() == 0


@pytest.mark.parametrize("job", [
    inventory.build_monthly_inventory, inventory.refresh_inventory_month, inventory.backfill_monthly_inventory, inventory.write_item_age_snapshots,
    corrections.reprice_monthly_inventory, corrections.restate_inventory, ingest.ingest_ledger, ingest.ingest_web_orders, ingest.ingest_sales_documents,
    customers.rfm_scores, customers.approx_rfm_scores, customers.rfm_segmentation, customers.segment_shares, customers.customer_clusters,
], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, job):
    folder = export(spark)
    assert job(spark, folder).count() == 0
    assert job(spark, folder).count() == 0


def test_an_export_of_invalid_rows_loads(spark):
    folder = export(spark, item_ledger=[entry(1, "10A", "2024-01-05", 0)])
    assert ingest.ingest_ledger(spark, folder).count() == 0


def price(no, item_no, start, end, amount):
    return {"price_no": no, "item_no": item_no, "start_date": d(start), "end_date": end and d(end), "unit_price": amount and Decimal(amount)}


def test_repricing_changes_two_measures_where_a_price_is_listed(spark):
    listed = [
        price(1, "10A", "2023-01-01", None, "7.50"), price(3, "10A", "2024-02-01", "2024-02-01", "8"), price(2, "10A", "2024-02-01", "2024-02-20", "9"),
        price(4, "10A", "2024-03-02", "2024-03-31", "1"), price(5, "10A", "2024-04-01", None, None), price(6, "10B", "2024-01-02", "2024-01-31", "3"),
        price(7, "10N", "2024-01-01", None, "4"),
    ]
    folder = export(
        spark, item_price=listed, item_card=[item("10A"), item("10B"), item("10N"), item("10a")],
        sku_card=[{"sku": "S", "item_no": "10A", "variant_code": "V", "unit_price": Decimal(6)}],
        item_ledger=[entry(1, "10A", "2023-12-01", 3), entry(2, "10A", "2024-02-05", -1), entry(3, "10B", "2023-12-01", 2)],
    )
    before = values(inventory.build_monthly_inventory(spark, folder))
    path = job_path(spark, "monthly_inventory", folder)
    after = values(corrections.reprice_monthly_inventory(spark, folder))
    expected = dict(before)
    for month, amount, stock in [(1, "7.5", 3), (2, "8", 3), (3, "7.5", 2), (4, "7.5", 2)]:
        expected["10A", 2024, month, PRICE] = Decimal(amount)
        expected["10A", 2024, month, VALUE] = Decimal(amount) * stock
        expected["10N", 2024, month, PRICE] = Decimal(4)
    assert after == expected and after["10N", 2024, 1, VALUE] is None
    writes = glob.glob(f"{path}/write=*")
    assert values(corrections.reprice_monthly_inventory(spark, folder)) == expected
    assert glob.glob(f"{path}/write=*") == writes


def test_late_entries_change_their_month_and_later_openings_only(spark, monkeypatch):
    late = dt.datetime(2024, 6, 1)
    sale = {"entry_type": 1, "document_type": 1}
    ledger = [
        entry(1, "10A", "2022-01-05", 10), entry(1, "10A", "2022-01-05", 10), entry(2, "10A", "2024-03-10", -2, late, **sale),
        entry(3, "10B", "2022-01-05", 4), entry(4, "10B", "2024-04-20", -1, late), entry(5, "10B", "2024-01-01", 9, late, location_code="WH99"),
    ]
    folder = export(spark, item_card=[item("10A"), item("10B")], item_ledger=ledger, sku_card=[{"sku": "S", "item_no": "10A", "variant_code": "V", "unit_price": Decimal(6)}])
    path = job_path(spark, "restated_inventory", folder)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # stopped when the report is written and the table is not
        patched.setattr(corrections, "correct_months", stop)
        with pytest.raises(KeyboardInterrupt):
            corrections.restate_inventory(spark, folder)
    assert values(inventory.read_monthly(spark, path))["10A", 2024, 4, OPENING] == 10
    first = len(glob.glob(f"{path}/write=*"))
    for _ in range(2):
        found = [(r.year, r.month, r.item_no, r.measure_name, r.old_value, r.new_value, r.difference) for r in corrections.restate_inventory(spark, folder).collect()]
        assert found == [(2024, 3, "10A", SALES, None, -2, -2), (2024, 4, "10A", OPENING, 10, 8, -2), (2024, 4, "10A", VALUE, 60, 48, -12)]
    newest = sorted(glob.glob(f"{path}/write=*"))[first:]
    assert [sorted(os.path.basename(m) for m in glob.glob(f"{w}/*/month=*")) for w in newest] == [["month=3", "month=4"]]


def test_restated_history_equals_a_build_from_all_entries(spark, data_root):
    folder, months = os.path.join(data_root, "odd"), [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    closed = dt.datetime(2024, 1, 15)
    changes = {(r.item_no, r.year, r.month, r.measure_name): (r.old_value, r.new_value) for r in corrections.restate_inventory(spark, folder, months, closed).collect()}
    item_card, sku, ledger = tables(spark, folder, "item_card", "sku_card", "item_ledger")
    after = values(inv.monthly_inventory(item_card, sku, ledger, months))
    before = values(inv.monthly_inventory(item_card, sku, ledger.where(F.col("entry_timestamp") < F.lit("2024-01-15").cast("timestamp_ntz")), months))
    assert values(inventory.read_monthly(spark, job_path(spark, "restated_inventory", folder))) == after
    assert changes == {k: (before[k], v) for k, v in after.items() if before[k] != v} and changes
