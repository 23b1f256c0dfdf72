"""Sales forecasts and customer clusters: what they promise about their errors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.functions.calendar import month_list
from stockroom.operators.clusters import cluster_customers
from stockroom.operators.forecast import forecast_sales
from stockroom.plans import customers, stock
from stockroom.plans.common import tables
from tests.helpers import d, frame


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    (ledger,) = tables(spark, folder, "item_ledger")
    rows = stock.demand_forecast(spark, folder).collect()
    march = forecast_sales(ledger, month_list((2024, 1), (2024, 2)), [(2024, 3)]).collect()
    last = {r.item_no: max(r.actual, 0) for r in march}
    assert len(rows) >= 100 and all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - float(r.actual)) for r in rows) <= sum(abs(last.get(r.item_no, 0) - r.actual) for r in rows)


def test_later_sales_do_not_change_a_forecast(spark, data_root):
    (ledger,) = tables(spark, os.path.join(data_root, "sf0.001"), "item_ledger")
    known, ahead = month_list((2021, 1), (2024, 3)), month_list((2024, 4), (2024, 6))
    changed = ledger.withColumn("quantity", F.when(F.col("posting_date") < F.lit(d("2024-04-01")), F.col("quantity")).otherwise(-999).cast("decimal(18,2)"))
    one, other = ({(r.item_no, r.month): r.forecast for r in forecast_sales(x, known, ahead).collect()} for x in (ledger, changed))
    assert one == other and one


def points(rows):
    x = np.array([[r.recency, np.log1p(r.frequency), np.log1p(max(r.monetary, 0))] for r in rows])
    spread = x.std(0)
    return (x - x.mean(0)) / np.where(spread > 0, spread, 1)


def cost(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in np.unique(labels))


def lloyd(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(100):
        labels = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[labels == c].mean(0) if (labels == c).any() else centres[c] for c in range(k)])
    return cost(x, labels)


def test_clusters_are_tight_and_numbered_by_value(spark, data_root):
    rows = customers.customer_clusters(spark, os.path.join(data_root, "sf0.01")).collect()
    x, labels = points(rows), np.array([r.cluster for r in rows])
    rng = np.random.default_rng(0)
    assert cost(x, labels) <= 1.1 * min(lloyd(x, 5, rng) for _ in range(10))
    means = [np.mean([r.monetary for r in rows if r.cluster == c]) for c in range(1, 6)]
    assert means == sorted(means, reverse=True)
    seen = {}
    assert all(seen.setdefault((r.recency, r.frequency, max(r.monetary, 0)), r.cluster) == r.cluster for r in rows)


@pytest.mark.parametrize("different", [1, 3])
def test_few_different_customers_are_their_own_clusters(spark, different):
    rows = [(f"c{i}", 7, 1 + i % different, 10.0 * (i % different)) for i in range(9)]
    found = cluster_customers(spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary double")).collect()
    assert {r.monetary: r.cluster for r in found} == {10.0 * i: different - i for i in range(different)} and len(found) == 9
