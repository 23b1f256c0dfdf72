"""Ageing, reporting locations and monthly movement rules on hand-built rows."""

import datetime as dt
import unicodedata
from decimal import Decimal
from stockroom.operators import inventory as inv
from stockroom.operators.ledger import reporting_locations
from tests.helpers import d, frame

AS_OF = dt.date(2024, 4, 1)


def test_reporting_locations(spark):
    locs = ["R", "R01", "RL", "R01L", "ONLINE", "WH31", "WH12", None, "online"]
    rows = [{"entry_no": i, "location_code": loc} for i, loc in enumerate(locs)]
    got = sorted(r.location_code for r in reporting_locations(frame(spark, "item_ledger", rows)).collect())
    assert got == ["ONLINE", "R", "R01", "WH31"]


def _ledger(spark, moves):
    rows = []
    for i, (day, qty, entry, doc, loc) in enumerate(moves):
        rows.append({
            "entry_no": i, "item_no": "10A00000001", "variant_code": "00M", "sku": "10A00000001-00M",
            "location_code": loc, "posting_date": d(day), "entry_type": entry, "document_type": doc,
            "quantity": Decimal(qty), "entry_timestamp": dt.datetime(2024, 6, 30),
        })
    return frame(spark, "item_ledger", rows)


MONTHS = [(2024, 1), (2024, 2), (2024, 3), (2024, 4)]


def test_opening_stock_has_no_zero_fill(spark):
    ledger = _ledger(spark, [("2024-01-31", "10", 0, 5, "R001"), ("2024-03-01", "-10", 1, 1, "R001")])
    got = {(r.month, r.value) for r in inv.opening_stock(ledger, MONTHS).collect()}
    assert got == {(2, Decimal("10.00")), (3, Decimal("10.00")), (4, Decimal("0.00"))}


def test_sales_and_other_inflow_rules(spark):
    moves = [
        ("2024-02-10", "-2", 1, 1, "R001"),
        ("2024-02-10", "-3", 1, 0, "R001"),
        ("2024-02-10", "1", 1, 3, "R001"),
        ("2024-02-10", "4", 9, 14, "R001"),
        ("2024-02-10", "5", 2, 7, "R001"),
        ("2024-02-10", "100", 0, 5, "R001"),
        ("2024-02-10", "1000", 0, 5, "R005L"),
        ("2024-02-29", "-1", 1, 1, "WH11"),
        ("2024-03-01", "-7", 1, 1, "WH11"),
    ]
    ledger = _ledger(spark, moves)
    sales = {r.month: r.value for r in inv.sales_outflow(ledger, MONTHS).collect()}
    other = {r.month: r.value for r in inv.other_inflow(ledger, MONTHS).collect()}
    opening = {r.month: r.value for r in inv.opening_stock(ledger, MONTHS).collect()}
    assert sales == {2: Decimal("-6.00"), 3: Decimal("-7.00")}
    assert other == {2: Decimal("10.00")}
    assert opening[3] == Decimal("104.00")


def test_repeated_entries_count_once(spark):
    ledger = _ledger(spark, [("2024-01-05", "10", 0, 5, "R001")])
    doubled = ledger.unionByName(ledger)
    got = {r.month: r.value for r in inv.opening_stock(doubled, MONTHS).collect()}
    assert got[2] == Decimal("10.00")


def test_stock_value_uses_same_month_and_highest_price(spark):
    ledger = _ledger(spark, [("2024-01-15", "10", 0, 5, "R001"), ("2024-02-15", "-6", 1, 1, "R001")])
    sku = frame(spark, "sku_card", [
        {"sku": "a", "item_no": "10A00000001", "variant_code": "00S", "product_group_code": "T", "unit_price": Decimal("5")},
        {"sku": "b", "item_no": "10A00000001", "variant_code": "00M", "product_group_code": "T", "unit_price": Decimal("6")},
        {"sku": "c", "item_no": "10A00000001", "variant_code": "00L", "product_group_code": "T", "unit_price": None},
    ])
    got = {r.month: r.value for r in inv.stock_value(ledger, sku, MONTHS).collect()}
    assert got == {2: Decimal("60.0000"), 3: Decimal("24.0000"), 4: Decimal("24.0000")}


def test_gender_ignores_case_and_normal_form(spark):
    descs = ["Áo nữ", "ÁO NỮ", "ao nu", None, unicodedata.normalize("NFD", "Váy Nữ dài"), "  nữa  "]
    rows = [{"item_no": str(i), "category_code": "10TOP", "product_group_code": "X", "description": t}
            for i, t in enumerate(descs)]
    got = [r.gender for r in inv.item_gender(frame(spark, "item_card", rows)).orderBy("item_no").collect()]
    assert got == ["Nữ", "Nữ", "Nam", "Nam", "Nữ", "Nữ"]


def test_scaffold_with_months_and_measures(spark):
    rows = [
        {"item_no": "10A00000001", "category_code": "10TOP", "product_group_code": "T", "first_receipt_date": d("2023-01-01")},
        {"item_no": "10A00000002", "category_code": "10TOP", "product_group_code": "T", "first_receipt_date": d("2024-02-15")},
    ]
    out = inv.monthly_scaffold(frame(spark, "item_card", rows), MONTHS).collect()
    per_item = {}
    for r in out:
        per_item.setdefault(r.item_no, set()).add((r.month, r.measure_name))
    assert len(per_item["10A00000001"]) == 20
    assert {m for m, _ in per_item["10A00000002"]} == {3, 4}


def test_multi_month_build_equals_single_month_builds(spark, sf001):
    from stockroom.plans.common import tables

    item, sku, ledger = tables(spark, sf001, "item_card", "sku_card", "item_ledger")
    together = inv.monthly_inventory(item, sku, ledger, MONTHS)
    apart = None
    for m in MONTHS:
        one = inv.monthly_inventory(item, sku, ledger, [m])
        apart = one if apart is None else apart.unionByName(one)
    assert together.exceptAll(apart).count() == 0
    assert apart.exceptAll(together).count() == 0
