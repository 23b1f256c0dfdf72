"""Customer jobs over the web-shop orders: RFM values, scores, segments and their summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import customers as cu
from stockroom.operators.baskets import recommend_products
from stockroom.operators.clusters import cluster_customers
from stockroom.operators.distributions import gaussian_density, histogram
from stockroom.operators.profile import table_profile as profile
from stockroom.operators.repurchase import repurchase_chances
from stockroom.plans.common import read_stored, tables
from stockroom.sources.tables import TABLES, require_columns
from stockroom.storage import job_path

AS_OF = dt.date(2017, 12, 31)
SEGMENT_COLUMNS = cu.SCORED_COLUMNS + ("segment",)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per web order, order date and customer."""
    (lines,) = tables(spark, data_dir, "web_order_line")
    return cu.order_totals(lines)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals without the returned orders."""
    lines, returns = tables(spark, data_dir, "web_order_line", "web_return")
    return cu.exclude_returns(cu.order_totals(lines), returns)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(spark, data_dir)


def rfm_values(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return cu.rfm_values(_valid(spark, data_dir), as_of)


def rfm_quintile_edges(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exact quintile edges of the three metrics."""
    values = cu.rfm_values(_valid(spark, data_dir), as_of)
    return cu.quintile_edges(values).select("metric", "q", "edge")


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Quintile scores and three-digit code per customer (exact edges)."""
    return cu.rfm_scores(cu.rfm_values(_valid(spark, data_dir), as_of))


def approx_rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Quintile scores from approximate edges (rank error at most n/10000), for very many customers."""
    return cu.rfm_scores(cu.rfm_values(_valid(spark, data_dir), as_of), exact=False)


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment map as one row per segment and code."""
    (segments,) = tables(spark, data_dir, "rfm_segment")
    return cu.segment_lookup(segments)


def _segmentation(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, orders_before: dt.date | None = None
) -> DataFrame:
    lines, returns, segments = tables(spark, data_dir, "web_order_line", "web_return", "rfm_segment")
    for df, name in ((lines, "web_order_line"), (returns, "web_return"), (segments, "rfm_segment")):
        require_columns(df, TABLES[name], name)
    orders = cu.exclude_returns(cu.order_totals(lines), returns)
    if orders_before is not None:
        orders = cu.restrict_orders(orders, orders_before)
    scored = cu.rfm_scores(cu.rfm_values(orders, as_of))
    return cu.label_segments(scored, cu.segment_lookup(segments))


def rfm_segmentation(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Score and label every customer, store the labelled customers and return the stored table."""
    path = job_path(spark, "customer_segments", data_dir)
    _segmentation(spark, data_dir, as_of).write.mode("overwrite").parquet(path)
    return read_stored(spark, path, SEGMENT_COLUMNS)


def segment_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers, total monetary value and mean recency per segment, largest first."""
    return cu.segment_summary(_segmentation(spark, data_dir, as_of))


def segment_shares(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each segment's share of customers and sales; the share table is stored and returned."""
    shares = cu.segment_shares(cu.segment_summary(_segmentation(spark, data_dir, as_of)))
    path = job_path(spark, "segment_shares", data_dir)
    shares.coalesce(1).write.mode("overwrite").parquet(path)
    cols = ("segment", "cust_count", "total_monetary", "avg_recency", "count_share", "monetary_share")
    return read_stored(spark, path, cols).orderBy(F.col("cust_count").desc(), F.col("segment"))


def segment_tiles(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Treemap tiles (label, size, percent text) by customer count and by sales."""
    shares = cu.segment_shares(cu.segment_summary(_segmentation(spark, data_dir, as_of)))
    return cu.segment_tiles(shares)


def segment_playbook(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Labelled customers with the playbook's description and recommended action."""
    return cu.attach_playbook(_segmentation(spark, data_dir, as_of), cu.playbook_frame(spark))


def metric_histogram(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Density histogram bars of recency, frequency and monetary over the labelled rows."""
    return histogram(_segmentation(spark, data_dir, as_of), cu.METRICS)


def metric_density(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Gaussian density curves of recency, frequency and monetary over the labelled rows."""
    return gaussian_density(_segmentation(spark, data_dir, as_of), cu.METRICS)


def table_profile(spark: SparkSession, data_dir: str, table: str = "web_order_line") -> DataFrame:
    """Column types, non-null counts and row count of one table."""
    (df,) = tables(spark, data_dir, table)
    return profile(df)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    earlier: dt.date = dt.date(2016, 12, 31),
    later: dt.date = AS_OF,
) -> DataFrame:
    """Customers moving between segments from ``earlier`` to ``later`` (each run scored on its own)."""
    before = _segmentation(spark, data_dir, earlier, orders_before=earlier + dt.timedelta(days=1))
    after = _segmentation(spark, data_dir, later)
    return cu.segment_migration(before, after)


def returned_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders and of sales returned, per order month."""
    lines, returns = tables(spark, data_dir, "web_order_line", "web_return")
    return cu.returned_share(cu.order_totals(lines), returns)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per order month."""
    (lines,) = tables(spark, data_dir, "web_order_line")
    return cu.monthly_active_customers(lines)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of web customers by first-order month, over non-returned orders."""
    return cu.cohort_retention(_valid(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    """Customers grouped by similar recency, frequency and monetary value."""
    return cluster_customers(rfm_values(spark, data_dir, as_of), k)


def product_recommendations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Products that each customer hasn't bought yet, but customers with the same purchases have."""
    lines, returns = tables(spark, data_dir, "web_order_line", "web_return")
    return recommend_products(lines, returns, top)


def repurchase_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2017, 10, 1), months: int = 3) -> DataFrame:
    """Chance that each customer orders again in the months from ``start``, and whether they did."""
    return repurchase_chances(_valid(spark, data_dir), start, months)
