"""Order totals, RFM values, quantile scoring, segments and distribution summaries."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from stockroom.operators.distributions import gaussian_density, histogram
from stockroom.operators.profile import table_profile

T = dt.datetime


def _bins_like_qcut(values, q=5):
    s = pd.Series(values, dtype="float64")
    edges = s.quantile([k / q for k in range(q + 1)], interpolation="linear").to_numpy()
    inner = edges[1:-1]
    return [1 + int(np.sum(inner < v)) for v in values]


def _fd_bins(x):
    x = np.asarray(x, dtype=float)
    n = len(x)
    lo, hi = x.min(), x.max()
    if lo == hi:
        return 1
    q1, q3 = np.quantile(x, [0.25, 0.75])
    iqr = q3 - q1
    if iqr == 0:
        return max(1, int(math.floor(math.sqrt(n))))
    return max(1, min(50, int(math.ceil((hi - lo) / (2 * iqr * n ** (-1 / 3))))))


@pytest.mark.parametrize("seed", [4, 5])
def test_histogram_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.gamma(2.0, 50.0, size=300), 2)
    df = spark.createDataFrame([(float(v),) for v in x], "m double")
    got = histogram(df, ["m"]).orderBy("bin").collect()
    k = _fd_bins(x)
    assert len(got) == k
    edges = np.linspace(x.min(), x.max(), k + 1)
    want, _ = np.histogram(x, bins=edges)
    assert [r["count"] for r in got] == list(want)
    assert math.isclose(sum(r["density"] * (r.upper - r.lower) for r in got), 1.0, rel_tol=1e-9)


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "m double")
    (row,) = histogram(df, ["m"]).collect()
    assert (row.bin, row.lower, row.upper, row["count"], row.density) == (1, 3.0, 3.0, 2, None)


def test_density_matches_brute_force(spark):
    x = np.array([1.0, 2.0, 2.0, 5.0, 9.5])
    df = spark.createDataFrame([(float(v),) for v in x], "m double")
    got = gaussian_density(df, ["m"], points=7).orderBy("point").collect()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 7)
    want = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)) for g in grid]
    assert [r.point for r in got] == list(range(7))
    for r, g, w in zip(got, grid, want):
        assert math.isclose(r.x, g, rel_tol=1e-12) and math.isclose(r.density, w, rel_tol=1e-9)
    flat = spark.createDataFrame([(1.0,), (1.0,)], "m double")
    assert gaussian_density(flat, ["m"]).count() == 0


def test_table_profile(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "x", None)], "a bigint, b string, c double")
    got = [tuple(r) for r in table_profile(df).orderBy("position").collect()]
    assert got == [(1, "a", "bigint", 2, 2), (2, "b", "string", 1, 2), (3, "c", "double", 1, 2)]


def test_approx_scores_stay_within_one_of_exact(spark, sf001):
    from stockroom.plans import customers as jobs

    exact = {r.customer_id: r for r in jobs.rfm_scores(spark, sf001).collect()}
    approx = {r.customer_id: r for r in jobs.approx_rfm_scores(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for cid, e in exact.items():
        a = approx[cid]
        assert (e.recency, e.frequency, e.monetary) == (a.recency, a.frequency, a.monetary)
        for s in ("r_score", "f_score", "m_score"):
            assert abs(e[s] - a[s]) <= 1


def test_approx_monthly_customers_close_to_exact(spark, sf001):
    from stockroom.plans import customers as jobs
    from stockroom.plans.common import tables

    (lines,) = tables(spark, sf001, "web_order_line")
    exact = {
        (r.year, r.month): r.n
        for r in lines.filter(F.col("customer_id").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    approx = {(r.year, r.month): r.customers for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.02 * n)


def test_approx_distinct_items_by_store_close_to_exact(spark, sf001):
    from stockroom.plans import revenue as jobs
    from stockroom.plans.common import tables

    header, line = tables(spark, sf001, "order_header", "order_line")
    exact = {
        (r.store_no, r.year, r.month): r.n
        for r in line.join(header.select("document_no", "store_no", "posting_date"), "document_no")
        .groupBy("store_no", F.year("posting_date").alias("year"), F.month("posting_date").alias("month"))
        .agg(F.countDistinct("item_no").alias("n")).collect()
    }
    approx = {(r.store_no, r.year, r.month): r.items for r in jobs.approx_distinct_items_by_store(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(1, 0.03 * n)
