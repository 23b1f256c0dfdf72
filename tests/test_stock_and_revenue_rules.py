"""Stock on hand fan-out, posted-document lookups and revenue report modes."""

import datetime as dt
from decimal import Decimal

import pytest

from stockroom.operators import revenue as rv
from stockroom.operators.stock import stock_on_hand
from stockroom.plans import revenue as jobs
from tests.helpers import d, frame


def test_stock_on_hand_balances_and_barcodes(spark):
    def move(i, item, sku, variant, qty):
        return {"entry_no": i, "item_no": item, "variant_code": variant, "sku": sku, "location_code": "R001",
                "posting_date": d("2024-01-01"), "entry_type": 0, "document_type": 5, "quantity": Decimal(qty),
                "entry_timestamp": dt.datetime(2024, 1, 1)}

    ledger = frame(spark, "item_ledger", [
        move(1, "I1", "I1-A", "A", "5"), move(2, "I1", "I1-A", "A", "-5"),
        move(3, "I2", "I2-A", "A", "-2"),
        move(4, "I3", "I3-A", "A", "3"),
        move(5, "I4", "I4-X", "X", "1"),
        move(5, "I4", "I4-X", "X", "1"),
    ])
    sku = frame(spark, "sku_card", [
        {"sku": s, "item_no": s[:2], "variant_code": "A", "size": "M", "product_group_code": "T",
         "unit_price": Decimal("9")} for s in ("I1-A", "I2-A", "I3-A")
    ])
    barcode = frame(spark, "item_barcode", [
        {"barcode": "b1", "item_no": "I3", "variant_code": "A"}, {"barcode": "b2", "item_no": "I3", "variant_code": "A"},
        {"barcode": "b3", "item_no": "I2", "variant_code": "A"},
    ])
    got = sorted((r.item_no, r.barcode, r.size, r.quantity) for r in
                 stock_on_hand(ledger, sku, barcode, "I1,I2,I3,I4", "R001").collect())
    assert got == [
        ("I2", "b3", "M", Decimal("-2.00")),
        ("I3", "b1", "M", Decimal("3.00")),
        ("I3", "b2", "M", Decimal("3.00")),
        ("I4", None, None, Decimal("1.00")),
    ]
    assert stock_on_hand(ledger, sku, barcode, "I3", "R001", variants="").count() == 0


def _docs(spark):
    header = frame(spark, "order_header", [
        {"document_no": "SO1", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-01-02"),
         "external_document_no": "EXT1", "web_order_id": None},
        {"document_no": "SO2", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-01-02"),
         "external_document_no": "", "web_order_id": ""},
    ])
    invoice = frame(spark, "posted_invoice", [{"posted_no": "PI1", "order_no": "SO1", "posting_date": d("2024-01-03")}])
    memo = frame(spark, "posted_credit_memo", [
        {"posted_no": "CM1", "return_order_no": "", "external_document_no": "EXT1", "posting_date": d("2024-01-04")},
        {"posted_no": "CM2", "return_order_no": "", "external_document_no": "EXT1", "posting_date": d("2024-01-04")},
        {"posted_no": "CM3", "return_order_no": "", "external_document_no": "", "posting_date": d("2024-01-04")},
    ])
    return header, invoice, memo


def test_posted_documents_fan_out_and_strict_mode(spark):
    header, invoice, memo = _docs(spark)
    loose = sorted((r.document_no, r.posted_no) for r in rv.posted_documents(header, invoice, memo).collect())
    assert loose == [("SO1", "PI1"), ("SO1", "PI1"), ("SO2", "CM3")]
    strict = sorted((r.document_no, r.posted_no or "") for r in rv.posted_documents(header, invoice, memo, False).collect())
    assert strict == [("SO1", "PI1"), ("SO1", "PI1"), ("SO2", "")]


def test_signed_amounts_keep_quantity(spark):
    line = frame(spark, "order_line", [
        {"document_no": "SR1", "line_no": 1, "quantity": Decimal(2), "amount": Decimal(100),
         "amount_including_vat": Decimal(110), "line_discount_amount": Decimal(5)},
        {"document_no": "sr2", "line_no": 1, "quantity": Decimal(1), "amount": Decimal(10),
         "amount_including_vat": None, "line_discount_amount": Decimal(0)},
    ])
    got = sorted(tuple(r) for r in rv.signed_amounts(line).collect())
    assert got[0][2:] == (Decimal("2.00"), Decimal("-100.00"), Decimal("-110.00"), Decimal("-5.00"))
    assert got[1][3:] == (Decimal("-10.00"), None, Decimal("0.00"))


def test_unknown_invoice_mode_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        jobs.revenue_report(spark, sf001, invoice_mode="x")


def test_posted_and_unposted_make_up_the_report(spark, sf001):
    every = jobs.revenue_report(spark, sf001)
    posted = jobs.revenue_report_posted(spark, sf001)
    unposted = jobs.revenue_report_unposted(spark, sf001)
    both = posted.unionByName(unposted)
    assert every.count() == both.count() > 0
    assert every.exceptAll(both).count() == 0


def test_store_list_tokens_compare_exactly(spark):
    store = frame(spark, "store_location", [
        {"company": "C", "store_no": "S1", "location_code": "R1", "start_date": d("2020-01-01"), "end_date": None},
        {"company": "C", "store_no": "S2", "location_code": "R2", "start_date": d("2020-01-01"), "end_date": None},
        {"company": "D", "store_no": "S1", "location_code": "R9", "start_date": d("2020-01-01"), "end_date": None},
    ])
    got = sorted(r.location_code for r in rv.store_periods(store, "S1,S1, S2,,", "C").collect())
    assert got == ["R1"]


def test_store_period_bounds(spark):
    store = frame(spark, "store_location", [
        {"company": "C", "store_no": "S1", "location_code": "R1", "start_date": d("2024-01-01"), "end_date": d("2024-01-31")},
        {"company": "C", "store_no": "S2", "location_code": "R2", "start_date": d("2024-01-01"), "end_date": None},
        {"company": "C", "store_no": "S3", "location_code": "R3", "start_date": d("2024-01-01"), "end_date": d("2024-12-31")},
        {"company": "C", "store_no": "S3", "location_code": "R3", "start_date": d("2024-01-10"), "end_date": d("2024-12-31")},
    ])
    header = frame(spark, "order_header", [
        {"document_no": "SO1", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-01-31")},
        {"document_no": "SO2", "store_no": "S1", "location_code": "R1", "posting_date": d("2024-02-01")},
        {"document_no": "SO3", "store_no": "S2", "location_code": "R2", "posting_date": d("2024-02-01")},
        {"document_no": "SO4", "store_no": "S3", "location_code": "R3", "posting_date": d("2024-02-01")},
    ])
    line = frame(spark, "order_line", [
        {"document_no": f"SO{i}", "line_no": 1, "item_no": "I", "variant_code": "V", "quantity": Decimal(1),
         "amount": Decimal(1), "amount_including_vat": Decimal(1), "line_discount_amount": Decimal(0)}
        for i in range(1, 5)
    ])
    item = frame(spark, "item_card", [{"item_no": "I", "category_code": "10TOP", "product_group_code": "T"}])
    sku = frame(spark, "sku_card", [{"sku": "I-V", "item_no": "I", "variant_code": "V", "product_group_code": "T"}])
    got = sorted(r.document_no for r in rv.store_sales_lines(header, line, store, item, sku).collect())
    assert got == ["SO1", "SO4", "SO4"]


def test_abc_classes_boundaries_ties_and_returns(spark):
    def head(doc, store):
        return {"document_no": doc, "store_no": store, "location_code": "R1", "posting_date": d("2024-01-02")}

    def ln(doc, no, item, amount):
        return {"document_no": doc, "line_no": no, "item_no": item, "variant_code": "A",
                "quantity": Decimal("1"), "amount": Decimal(amount)}

    header = frame(spark, "order_header", [head("SO1", "S1"), head("SR1", "S1"), head("SO2", "S2")])
    line = frame(spark, "order_line", [
        # S1: positive total 100; P holds exactly 80 so Q starts at the A limit and is B.
        ln("SO1", 10000, "P", "80"), ln("SO1", 20000, "Q", "15"),
        ln("SO1", 30000, "R", "5"), ln("SO1", 40000, "T", "5"), ln("SR1", 10000, "T", "5"),
        ln("SO1", 50000, "U", "2"), ln("SR1", 20000, "U", "4"),
        # S2: two tied items; the smaller item number ranks first and both stay A.
        ln("SO2", 10000, "Y", "50"), ln("SO2", 20000, "X", "50"),
        # a line whose header is missing is not reported
        ln("SO9", 10000, "P", "999"),
    ])
    got = {(r.store_no, r.item_no): (r.rank, r.abc_class, r.revenue_share, r.cumulative_share)
           for r in rv.abc_item_classes(header, line).collect()}
    assert got == {
        ("S1", "P"): (1, "A", 0.8, 0.8),
        ("S1", "Q"): (2, "B", 0.15, 0.95),
        ("S1", "R"): (3, "C", 0.05, 1.0),
        ("S1", "T"): (4, "C", None, None),
        ("S1", "U"): (5, "C", None, None),
        ("S2", "X"): (1, "A", 0.5, 0.5),
        ("S2", "Y"): (2, "A", 0.5, 1.0),
    }


def test_season_sell_through_accumulates_per_location_and_season(spark):
    from stockroom.operators.ledger import season_sell_through

    def move(i, item, loc, day, et, dt_, qty):
        return {"entry_no": i, "item_no": item, "location_code": loc, "posting_date": d(day),
                "entry_type": et, "document_type": dt_, "quantity": Decimal(qty)}

    ledger = frame(spark, "item_ledger", [
        move(1, "I1", "R001", "2024-01-05", 0, 5, "10"),
        move(1, "I1", "R001", "2024-01-05", 0, 5, "10"),   # exported twice, counted once
        move(2, "I1", "R001", "2024-01-20", 1, 0, "-3"),
        move(3, "I2", "R001", "2024-02-03", 4, 9, "10"),   # inbound transfer
        move(4, "I2", "R001", "2024-02-04", 4, 9, "-4"),   # outbound transfer is not a receipt
        move(5, "I2", "R001", "2024-03-10", 1, 1, "-6"),
        move(6, "I2", "R001", "2024-03-11", 1, 3, "2"),    # a return is not netted
        move(7, "I1", "R005L", "2024-01-05", 0, 5, "7"),   # consignment location does not count
        move(8, "I3", "WH31", "2024-01-07", 1, 0, "-1"),   # sold before anything was received
    ])
    item = frame(spark, "item_card", [
        {"item_no": "I1", "season": "SS24"}, {"item_no": "I2", "season": "SS24"},
        {"item_no": "I3", "season": None},
    ])
    got = sorted(
        (r.location_code, r.season, r.month, r.received, r.sold, r.received_to_date, r.sold_to_date, r.sell_through)
        for r in season_sell_through(ledger, item).collect()
    )
    q = Decimal
    assert got == [
        ("R001", "SS24", 1, q("10.00"), q("3.00"), q("10.00"), q("3.00"), 0.3),
        ("R001", "SS24", 2, q("10.00"), q("0.00"), q("20.00"), q("3.00"), 0.15),
        ("R001", "SS24", 3, q("0.00"), q("6.00"), q("20.00"), q("9.00"), 0.45),
        ("WH31", None, 1, q("0.00"), q("1.00"), q("0.00"), q("1.00"), None),
    ]


def test_category_turnover_uses_average_stock_and_keeps_cardless_items(spark):
    from stockroom.operators.ledger import category_stock_turnover

    def move(i, item, day, et, dt_, qty):
        return {"entry_no": i, "item_no": item, "location_code": "R001", "posting_date": d(day),
                "entry_type": et, "document_type": dt_, "quantity": Decimal(qty)}

    ledger = frame(spark, "item_ledger", [
        move(1, "I1", "2023-12-20", 0, 5, "10"),
        move(2, "I1", "2024-01-10", 1, 0, "-4"),
        move(3, "I1", "2024-01-11", 3, 0, "-2"),   # a negative adjustment lowers stock but is no sale
        move(4, "I2", "2024-01-15", 0, 5, "6"),
        move(5, "I9", "2024-01-03", 1, 1, "-1"),   # no item card, never received
    ])
    item = frame(spark, "item_card", [
        {"item_no": "I1", "category_code": "10TOP"}, {"item_no": "I2", "category_code": "10TOP"},
    ])
    got = sorted(
        (r.category_code or "", r.month, r.items, r.units_sold, r.opening_stock, r.closing_stock, r.turnover)
        for r in category_stock_turnover(ledger, item, [(2024, 1), (2024, 2)]).collect()
    )
    q = Decimal
    assert got == [
        ("", 1, 1, q("1.00"), q("0.00"), q("-1.00"), None),
        ("", 2, 1, q("0.00"), q("-1.00"), q("-1.00"), None),
        ("10TOP", 1, 2, q("4.00"), q("10.00"), q("10.00"), 0.4),
        ("10TOP", 2, 2, q("0.00"), q("10.00"), q("10.00"), 0.0),
    ]


def test_abc_classes_match_a_plain_sort_across_many_buckets(spark):
    import random

    rnd = random.Random(17)
    headers, lines = [], []
    for s in ("S1", "S2", None):
        for k in range(3):
            doc = f"{'SR' if k == 2 else 'SO'}{s}{k}"
            headers.append({"document_no": doc, "store_no": s, "location_code": "R1", "posting_date": d("2024-01-02")})
            for n in range(120):
                item = None if n == 0 else f"I{rnd.randrange(60):02d}"
                amount = rnd.choice(["5", "5", "0", "1", "999", "123456", "0.01", "40000000"]) if n % 7 else None
                lines.append({"document_no": doc, "line_no": n, "item_no": item, "variant_code": "A",
                              "quantity": Decimal("1"), "amount": None if amount is None else Decimal(amount)})
    header = frame(spark, "order_header", headers)
    line = frame(spark, "order_line", lines)

    nets = {}
    for r in lines:
        store = next(h["store_no"] for h in headers if h["document_no"] == r["document_no"])
        sign = -1 if r["document_no"].startswith("SR") else 1
        key = (store, r["item_no"])
        if r["amount"] is not None:
            nets[key] = nets.get(key) or Decimal(0)
            nets[key] += sign * r["amount"]
        else:
            nets.setdefault(key, None)
    expected = {}
    for store in {k[0] for k in nets}:
        items = [(i, v) for (s, i), v in nets.items() if s == store]
        items.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0] is not None, t[0] or ""))
        total = sum(v for _, v in items if v is not None and v > 0)
        through = Decimal(0)
        for rank, (i, v) in enumerate(items, 1):
            if v is not None and v > 0:
                cls = "A" if through < total * Decimal("0.8") else "B" if through < total * Decimal("0.95") else "C"
                through += v
            else:
                cls = "C"
            expected[(store, i)] = (rank, cls)
    got = {(r.store_no, r.item_no): (r.rank, r.abc_class) for r in rv.abc_item_classes(header, line).collect()}
    assert got == expected
