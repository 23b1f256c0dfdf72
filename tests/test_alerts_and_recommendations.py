"""Sales alerts, recommendations, repurchase chances and the list of unposted documents on small cases."""

import datetime as dt
import glob
import os
import random
import tempfile
from decimal import Decimal

import numpy as np
import pytest

from stockroom.operators import related
from stockroom.operators.alerts import unusual_days
from stockroom.operators.baskets import recommend_products
from stockroom.operators.repurchase import repurchase_chances
from stockroom.plans import customers
from stockroom.streaming.sales import live_unposted_sales
from tests.helpers import d, frame


def sales(spark, days):
    """One document of one store for each (day, amount); amounts below 0 are returns."""
    headers, lines = [], []
    for i, (day, amount) in enumerate(days):
        number = f"{'sr' if amount < 0 else 'SO'}{i}"
        headers.append(dict(document_no=number, store_no="S1", posting_date=day))
        lines.append(dict(document_no=number, line_no=1, amount=Decimal(abs(amount))))
    return frame(spark, "order_header", headers), frame(spark, "order_line", lines)


def test_days_far_from_the_same_weekday_are_reported(spark):
    weeks = [d("2024-01-01") + dt.timedelta(7 * i) for i in range(12)]
    amounts = [10, 12, 10, 12, 10, 12, 10, 12, 16, 17, -40]  # the twelfth Monday has no document
    days = [*zip(weeks, amounts), (weeks[11] + dt.timedelta(1), 5)]
    found = {r.day: (r.kind, float(r.revenue), float(r.expected), float(r.spread)) for r in unusual_days(*sales(spark, days)).collect()}
    # 16 and 17 lie exactly 5 spreads above 11 and 12, which is still usual.
    assert found == {
        weeks[10]: ("low", -40.0, 12.0, 2.0),
        weeks[11]: ("missing", 0.0, 12.0, 2.0),
        weeks[11] + dt.timedelta(1): ("high", 5.0, 0.0, 0.0),
    }


def test_no_sales_give_no_alerts(spark):
    assert unusual_days(*sales(spark, [])).collect() == []


def purchases(spark, bought):
    rows = [dict(row_id=i, order_id=o, customer_id=c, product_id=p) for i, (c, p, o) in enumerate(bought)]
    return frame(spark, "web_order_line", rows)


@pytest.mark.parametrize("block_items", [1, 200])
def test_recommendations_follow_shared_purchases(spark, block_items):
    bought = [(c, p, "o") for c in ("a", "b", "c") for p in ("x", "y", "z")] + [("d", "x", "o"), ("d", "x", "o2"), (None, "x", "o"), ("e", "q", "o")]
    bought += [("d", "y", "returned"), ("d", None, "o")]
    returns = frame(spark, "web_return", [dict(order_id="returned"), dict(order_id="returned"), dict(order_id=None)])
    rows = recommend_products(purchases(spark, bought), returns, block_items=block_items).collect()
    # Three of the four buyers of x also bought y, whose buyers are these three: 9 / (4 * 3).
    assert sorted(map(tuple, rows)) == [("d", 1, "y", 750_000), ("d", 2, "z", 750_000)]
    assert recommend_products(purchases(spark, []), returns).collect() == []


def expected_recommendations(bought):
    buyers, had, found = {}, {}, []
    for c, p in bought:
        buyers.setdefault(p, set()).add(c)
        had.setdefault(c, set()).add(p)
    for c, own in had.items():
        score = {}
        for q in set(buyers) - own:
            both = [(len(buyers[p] & buyers[q]), len(buyers[p]) * len(buyers[q])) for p in own]
            score[q] = sum(1_000_000 * n * n // of for n, of in both if n >= 3)
        best = sorted((-x, q) for q, x in score.items() if x)[:10]
        found += [(c, rank, q, -x) for rank, (x, q) in enumerate(best, 1)]
    return sorted(found)


def test_recommendations_form_no_row_for_each_pair_of_products(spark):
    pick = random.Random(5)
    bought = {(f"c{pick.randrange(40)}", f"p{int(pick.paretovariate(0.7)) % 60}") for _ in range(900)}
    found = recommend_products(purchases(spark, [(c, p, "o") for c, p in bought]), frame(spark, "web_return", []), block_items=9, group_entries=100)
    assert sorted(map(tuple, found.collect())) == expected_recommendations(bought)
    assert "explode(flatten" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_long_work_is_done_in_bounded_steps(monkeypatch):
    monkeypatch.setattr(related, "CELLS", 4)
    first, size = np.array([7, 0, 3, 5, 1]), np.array([2, 0, 6, 1, 3])
    steps = [(some, list(at)) for some, _, at in related._runs(first, size)]
    assert [x for _, at in steps for x in at] == [7, 8, 3, 4, 5, 6, 7, 8, 5, 1, 2, 3]
    assert [(some.start, some.stop) for some, _ in steps] == [(0, 2), (2, 3), (3, 5)]


def orders(spark, rows):
    return spark.createDataFrame([(str(i), dt.datetime.fromisoformat(day), c) for i, (c, day) in enumerate(rows)], "order_id string, order_date timestamp_ntz, customer_id string")


def test_later_orders_do_not_change_a_chance(spark):
    early = [("a", "2017-01-03"), ("a", "2017-04-03"), ("a", "2017-08-03"), ("b", "2017-02-01"), ("c", "2017-09-30T23:59:59")]
    late = [("b", "2017-10-01"), ("a", "2018-01-01"), ("new", "2017-11-01")]
    one, other = ({r.customer_id: r for r in repurchase_chances(orders(spark, x), d("2017-10-01")).collect()} for x in (early, early + late))
    assert {c: r.probability for c, r in one.items()} == {c: r.probability for c, r in other.items()}
    assert {c: r.bought for c, r in other.items()} == {"a": False, "b": True, "c": False}
    assert all(0 <= r.probability <= 1 for r in one.values()) and one["a"].probability > one["b"].probability
    assert repurchase_chances(orders(spark, [("a", "2017-09-01")]), d("2017-10-01")).first().probability > 0
    assert repurchase_chances(orders(spark, []), d("2017-10-01")).collect() == []


def test_chances_know_more_than_the_mean(spark, data_root):
    rows = customers.repurchase_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    share = sum(r.bought for r in rows) / len(rows)
    error = sum((r.probability - r.bought) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error <= 0.95 * share * (1 - share)


def test_unposted_documents_leave_the_list_in_any_order_of_arrival(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")

    def arrive(table, part, rows):
        frame(spark, table, rows).coalesce(1).write.parquet(f"{folder}/{part}")
        (file,) = glob.glob(f"{folder}/{part}/*.parquet")
        os.link(file, f"{folder}/{table}-{part}.parquet")

    def waiting():
        return sorted((r.document_no, r.lines, float(r.net_amount)) for r in live_unposted_sales(spark, folder).collect())

    arrive("order_line", "lines", [dict(document_no=n, line_no=i, amount=Decimal(5)) for n, i in [("SO1", 1), ("SO1", 2), ("SR3", 1), ("SO9", 1)]])
    assert waiting() == []
    arrive("posted_invoice", "early", [dict(posted_no="P2", order_no="SO2")])
    arrive("order_header", "heads", [dict(document_no=n, store_no="S1", external_document_no=f"x{n}") for n in ("SO1", "SO2", "SR3", "SO4")])
    assert waiting() == [("SO1", 2, 10.0), ("SO4", 0, 0.0), ("SR3", 1, -5.0)]
    arrive("order_line", "more", [dict(document_no="SO4", line_no=1, amount=Decimal(7))])
    arrive("posted_credit_memo", "memo", [dict(posted_no="M3", return_order_no="", external_document_no="xSR3")])
    assert waiting() == waiting() == [("SO1", 2, 10.0), ("SO4", 1, 7.0)]
    arrive("posted_invoice", "late", [dict(posted_no="P1", order_no="SO1")])
    assert waiting() == [("SO4", 1, 7.0)]
