"""Days on which a store's sales are missing or far from usual."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.text import starts_with_return

MONEY = "decimal(38,2)"


def _median(values: Column, size: int) -> Column:
    """The exact median of an array of ``size`` decimals, with one more decimal place."""
    ordered = F.array_sort(values)
    return (ordered[(size - 1) // 2] + ordered[size // 2]) * F.lit(Decimal("0.5"))


def daily_revenue(header: DataFrame, line: DataFrame) -> DataFrame:
    """Documents and net revenue per store for every day from the store's first to the last of all stores.

    Lines are summed per document before they meet the headers. Documents without a
    store or posting date count nowhere.
    """
    totals = line.groupBy("document_no").agg(F.sum("amount").alias("amount"))
    signed = F.when(starts_with_return("document_no"), -F.col("amount")).otherwise(F.col("amount"))
    dated = header.where(F.col("store_no").isNotNull() & F.col("posting_date").isNotNull())
    booked = dated.join(totals, "document_no", "left").groupBy("store_no", F.col("posting_date").alias("day"))
    booked = booked.agg(F.count("*").alias("documents"), F.sum(signed).cast(MONEY).alias("revenue"))

    first = dated.groupBy("store_no").agg(F.min("posting_date").alias("first"))
    last = dated.agg(F.max("posting_date").alias("last"))  # one row
    days = first.join(F.broadcast(last)).select("store_no", F.explode(F.sequence("first", "last")).alias("day"))
    revenue = F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue")
    return days.join(booked, ["store_no", "day"], "left").select("store_no", "day", F.coalesce("documents", F.lit(0)).alias("documents"), revenue)


def unusual_days(header: DataFrame, line: DataFrame, weeks: int = 8, limit: int = 5) -> DataFrame:
    """Compare every day of a store with the same weekday of the ``weeks`` weeks before.

    ``missing``: the day has no document, though each of those days has one. ``high``
    and ``low``: revenue is more than ``limit`` times the usual ``spread`` (median
    distance from the median) away from the ``expected`` median. Days with a shorter
    past are left out.
    """
    same_weekday = Window.partitionBy("store_no", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    past = F.collect_list(F.struct("revenue", "documents")).over(same_weekday)
    compared = daily_revenue(header, line).withColumn("past", past).where(F.size("past") == weeks)
    expected = compared.withColumn("expected", _median(F.col("past.revenue"), weeks).cast("decimal(38,3)"))
    distances = F.transform("past.revenue", lambda x: F.abs(x - F.col("expected")).cast("decimal(38,3)"))
    judged = expected.withColumn("spread", _median(distances, weeks).cast("decimal(38,4)"))
    missing = (F.col("documents") == 0) & F.forall("past.documents", lambda n: n > 0)
    away, allowed = F.col("revenue") - F.col("expected"), F.col("spread") * limit
    kind = F.when(missing, "missing").when(away > allowed, "high").when(-away > allowed, "low")
    return judged.withColumn("kind", kind).where("kind IS NOT NULL").select("store_no", "day", "kind", "revenue", "expected", "spread")
