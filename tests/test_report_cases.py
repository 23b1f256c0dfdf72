"""Small worked cases of the stock and revenue reports, with the rows each should give."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockroom.operators import ledger, revenue, stock
from tests.helpers import d, frame

PURCHASE, SHIPMENT, TILL, TRANSFER = (0, 5), (1, 1), (1, 0), (4, 9)


def rows(found):
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def moves(spark):
    listed = [
        # entry, item, location, day, kind, quantity, days until written
        (1, "I1", "R001", "2024-01-05", PURCHASE, 10, 0),
        (1, "I1", "R001", "2024-01-05", PURCHASE, 10, 0),  # a copy
        (2, "I1", "R001", "2024-01-20", SHIPMENT, -4, 8),
        (3, "I1", "R01L", "2024-01-21", TILL, -3, 7),  # consignment, not a reporting location
        (4, "I2", "WH11", "2023-05-01", PURCHASE, 6, 0),
        (5, "I2", "WH11", "2023-12-31", TILL, -1, 0),
        (6, "I2", "WH11", "2024-07-01", TILL, -1, 0),
        (7, "I3", None, "2024-02-01", (7, 7), -9, 40),
        (8, "I3", "wh11", "2024-02-01", TRANSFER, -2, 0),
        (9, "I4", "ONLINE", "2024-06-30", TILL, 0, 0),
        (10, "I4", "ONLINE", "2024-03-01", PURCHASE, 5, 0),
    ]
    return frame(spark, "item_ledger", [
        {"entry_no": n, "item_no": item, "variant_code": "A", "sku": f"{item}-A", "location_code": place, "posting_date": d(day),
         "entry_type": kind[0], "document_type": kind[1], "quantity": D(quantity),
         "entry_timestamp": dt.datetime.fromisoformat(day) + dt.timedelta(days=late, hours=23)}
        for n, item, place, day, kind, quantity, late in listed
    ])


@pytest.fixture(scope="module")
def items(spark):
    return frame(spark, "item_card", [
        {"item_no": "I1", "first_receipt_date": d("2024-01-05"), "collections": ["Linen", "Linen", None], "unit_price": D("10")},
        {"item_no": "I2", "first_receipt_date": d("2023-05-02"), "collections": ["Linen", "linen"], "unit_price": None},
        {"item_no": "I3", "first_receipt_date": d("2024-01-01"), "collections": [], "unit_price": D("7")},
        {"item_no": "I4", "first_receipt_date": None, "collections": None, "unit_price": D("5")},
        {"item_no": "I9", "first_receipt_date": None, "collections": ["Denim"], "unit_price": None},
    ])


def test_negative_balances_at_every_named_location(moves):
    assert rows(ledger.negative_balances(moves)) == [("I1", "A", "R01L", D("-3")), ("I3", "A", "wh11", D("-2"))]


def test_movements_by_kind(moves):
    found = {r[:4]: r[4:] for r in rows(ledger.movement_by_location(moves))}
    assert len(found) == 10
    assert found["R001", 2024, 1, "purchase"] == (D("10"), 1)
    assert found[None, 2024, 2, "other"] == (D("-9"), 1)
    assert found["WH11", 2023, 12, "till_sale"] == (D("-1"), 1)
    assert found["wh11", 2024, 2, "transfer"] == (D("-2"), 1)


def test_late_entries_by_whole_days(moves):
    found = {r[:2]: r[2:] for r in rows(ledger.late_entries(moves))}
    assert found[2024, 1] == (3, 1, D("-4"), 8)
    assert found[2024, 2] == (2, 1, D("-9"), 40)
    assert found[2023, 5] == (1, 0, D("0"), 0)


def test_dead_stock_looks_at_sales_inside_the_window(moves):
    # I2 sold the day before the window and the day after it; I4 on its last day.
    assert rows(ledger.dead_stock(moves)) == [("I2", D("5"), d("2024-07-01"))]


def test_first_receipt_status(moves, items):
    assert [(r[0], r[3]) for r in rows(ledger.first_receipt_check(items, moves))] == [
        ("I1", "match"), ("I2", "differ"), ("I3", "ledger_missing"), ("I4", "card_missing"), ("I9", "both_missing"),
    ]


def test_collections_count_each_item_once(moves, items):
    assert rows(ledger.collection_stock(items, moves)) == [("Denim", 1, D("0")), ("Linen", 2, D("10")), ("linen", 1, D("4"))]


def test_weeks_of_cover(moves):
    found = {r[:2]: r[2:] for r in rows(ledger.weeks_of_cover(moves, dt.date(2024, 2, 1), 4))}
    assert found == {("I1", "R001"): (D("6"), 1.0, 6.0), ("I2", "WH11"): (D("5"), 0.0, None)}


@pytest.fixture(scope="module")
def skus(spark):
    listed = [("I1-A", "I1", "A", "12", "M"), ("I1-B", "I1", "B", "10", None), ("I2-A", "I2", "A", "3", "L"), ("I9-A", "I9", "A", None, "L"), ("X", "IX", "A", "1", "M")]
    return frame(spark, "sku_card", [
        {"sku": s, "item_no": i, "variant_code": v, "unit_price": p and D(p), "size": size, "product_group_code": "TOP"} for s, i, v, p, size in listed
    ])


def test_price_mismatch_includes_one_missing_price(skus, items):
    assert rows(stock.sku_price_mismatch(skus, items)) == [("I1-A", "I1", D("12"), D("10"), D("2")), ("I2-A", "I2", D("3"), None, None)]


def test_barcodes_of_registered_and_unregistered_variants(spark, skus):
    codes = frame(spark, "item_barcode", [{"barcode": b, "item_no": i, "variant_code": "A"} for b, i in (("1", "I1"), ("2", "I1"), ("3", "I7"))])
    assert rows(stock.barcode_coverage(skus, codes)) == [
        ("I1", "A", "I1-A", 2), ("I1", "B", "I1-B", 0), ("I2", "A", "I2-A", 0), ("I7", "A", None, 1), ("I9", "A", "I9-A", 0), ("IX", "A", "X", 0),
    ]


@pytest.fixture(scope="module")
def headers(spark):
    listed = [("SO1", "S1", "L1", "2024-01-10"), ("SO2", "S1", "L2", "2024-01-31"), ("SR1", "S1", "L1", "2024-02-01"), ("SR2", "S2", "L1", "2024-02-01"), ("SO3", "S3", "L3", "2024-02-01")]
    return frame(spark, "order_header", [{"document_no": n, "store_no": s, "location_code": p, "posting_date": d(day)} for n, s, p, day in listed])


@pytest.fixture(scope="module")
def lines(spark):
    listed = [
        ("SO1", 1, "I1", "A", "TOP", 3, 100), ("SO1", 2, "I1", "B", None, 1, 50), ("SO2", 1, "I2", "A", "TOP", 1, 50), ("SR1", 1, "I1", "A", "TOP", 1, 40),
        ("SR2", 1, "I2", "Z", "TOP", 1, 30), ("SO8", 1, "I1", "A", "TOP", 7, 999), ("SO3", 1, "I0", "A", "TOP", 2, 0),
    ]
    return frame(spark, "order_line", [
        {"document_no": n, "line_no": k, "item_no": i, "variant_code": v, "category_code": c, "quantity": D(q), "amount": D(a),
         "amount_including_vat": D(a) * 2, "line_discount_amount": D(1)} for n, k, i, v, c, q, a in listed
    ])


def test_monthly_revenue_subtracts_returns(headers, lines):
    assert rows(revenue.store_monthly_revenue(headers, lines)) == [
        ("S1", 2024, 1, D("200"), D("400"), D("3"), 3, 2), ("S1", 2024, 2, D("-40"), D("-80"), D("-1"), 1, 1),
        ("S2", 2024, 2, D("-30"), D("-60"), D("-1"), 1, 1), ("S3", 2024, 2, D("0"), D("0"), D("1"), 1, 1),
    ]


def test_category_shares_of_a_month(headers, lines):
    assert rows(revenue.category_revenue_share(headers, lines)) == [
        (2024, 1, "TOP", D("150"), 0.75), (2024, 1, None, D("50"), 0.25), (2024, 2, "TOP", D("-70"), 1.0),
    ]


def test_return_share_without_sales_is_null(headers, lines):
    assert rows(revenue.return_share_by_store(headers, lines)) == [("S1", D("200"), D("40"), 0.2), ("S2", D("0"), D("30"), None), ("S3", D("0"), D("0"), None)]


def test_orphan_lines_name_the_first_problem(headers, lines, items, skus):
    assert rows(revenue.orphan_sales_lines(headers, lines, items, skus)) == [
        ("SO3", 1, "I0", "A", "unknown_item"), ("SO8", 1, "I1", "A", "no_header"), ("SR2", 1, "I2", "Z", "unknown_variant"),
    ]


def test_size_mix_leaves_out_unregistered_variants(headers, lines, skus):
    assert rows(revenue.size_mix_by_group(headers, lines, skus)) == [("TOP", "L", D("1"), 0.25), ("TOP", "M", D("2"), 0.5), ("TOP", None, D("1"), 0.25)]


def test_headers_outside_their_store_period(spark, headers):
    periods = frame(spark, "store_location", [
        {"company": c, "store_no": s, "location_code": p, "start_date": d(a), "end_date": b and d(b)}
        for c, s, p, a, b in [("C", "S1", "L1", "2024-01-01", "2024-01-31"), ("C", "S1", "L2", "2024-01-31", None), ("C", "S2", "L9", "2020-01-01", None), ("OTHER", "S3", "L3", "2020-01-01", None)]
    ])
    assert [(r[0], r[4]) for r in rows(revenue.headers_outside_store_period(headers, periods, "C"))] == [
        ("SO3", "unknown_store"), ("SR1", "outside_period"), ("SR2", "wrong_location"),
    ]


def test_orders_posted_more_than_once_or_not_at_all(spark, headers):
    invoices = frame(spark, "posted_invoice", [
        {"posted_no": p, "order_no": o, "posting_date": d(day)}
        for p, o, day in [("P1", "SO1", "2024-01-11"), ("P2", "SO1", "2024-01-15"), ("P2", "SO1", "2024-01-15"), ("P3", "SO2", "2024-02-01"), ("P4", "SO7", "2024-02-01"), ("P5", "SO7", "2024-02-01")]
    ])
    memos = frame(spark, "posted_credit_memo", [{"posted_no": "M1", "return_order_no": "SR1", "external_document_no": "", "posting_date": d("2024-02-03")}])
    assert rows(revenue.multi_posted_orders(headers, invoices, memos)) == [("SO1", 2, d("2024-01-11"), d("2024-01-15"))]
    assert rows(revenue.unposted_by_store(headers, invoices, memos)) == [("S1", 2024, 1, 2, 0), ("S1", 2024, 2, 1, 0), ("S2", 2024, 2, 1, 1), ("S3", 2024, 2, 1, 1)]
