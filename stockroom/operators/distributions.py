"""Distribution summaries of numeric columns: histogram bars and a smoothed density.

Both work on (metric, value) rows, so several columns are summarised by one
pass; per-metric statistics are a few numbers and travel by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.quantiles import exact_quantiles, long_values


def histogram(df: DataFrame, columns: Sequence[str], max_bins: int = 50) -> DataFrame:
    """Density histogram bars per column, with the Freedman–Diaconis bin count.

    Bin width is ``2·IQR·n^(−1/3)`` (IQR from exact interpolated quartiles);
    bins = min(max_bins, ceil(range / width)), or floor(√n) when the IQR is 0,
    at least 1. Bins are equal-width over [min, max], each [lower, upper) and
    the last closed; empty bins are listed. A constant column gives a single
    bin with lower = upper and a NULL density.
    """
    vals = long_values(df, columns)
    quart = exact_quantiles(df, columns, q=4, ks=[1, 3])
    iqr = quart.groupBy("metric").agg(
        (F.max(F.when(F.col("k") == 3, F.col("edge"))) - F.max(F.when(F.col("k") == 1, F.col("edge")))).alias("iqr")
    )
    stats = vals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).join(iqr, "metric")
    n = F.col("n").cast("double")
    width = 2 * F.col("iqr") * F.pow(n, -1.0 / 3)
    fd_bins = F.least(F.lit(max_bins), F.ceil((F.col("hi") - F.col("lo")) / width))
    bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).when(
        F.col("iqr") == 0, F.floor(F.sqrt(n))
    ).otherwise(fd_bins)
    stats = stats.withColumn("bins", F.greatest(F.lit(1), bins).cast("int")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.col("bins")
    )

    def lower(b):
        return F.col("lo") + (b - 1) * F.col("w")

    def upper(b):
        return F.when(b == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + b * F.col("w"))

    guess = F.least(
        F.col("bins"),
        F.when(F.col("w") > 0, F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1).otherwise(1),
    ).cast("int")
    placed = vals.join(F.broadcast(stats), "metric").withColumn("g", guess)
    fixed = F.when((F.col("g") > 1) & (F.col("value") < lower(F.col("g"))), F.col("g") - 1).when(
        (F.col("g") < F.col("bins")) & (F.col("value") >= upper(F.col("g"))), F.col("g") + 1
    ).otherwise(F.col("g"))
    counts = placed.groupBy("metric", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = grid.join(counts, ["metric", "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )
    lo_b, up_b = lower(F.col("bin")), upper(F.col("bin"))
    return out.select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        lo_b.alias("lower"),
        up_b.alias("upper"),
        "count",
        F.when(up_b > lo_b, F.col("count") / (F.col("n") * (up_b - lo_b))).alias("density"),
    )


def gaussian_density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth.

    Bandwidth ``h = sample stddev · n^(−1/5)``; the grid runs from
    ``min − 3h`` to ``max + 3h`` with both ends included. Equal values are
    first counted together, then every distinct value adds its weighted
    kernel to all grid points in one array expression, and the arrays are
    summed per grid point by a partial aggregation; nothing is paired up by a
    join. A column with zero spread gives no rows.
    """
    vals = long_values(df, columns)
    stats = vals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"),
    )
    stats = (
        stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
        .filter(F.col("h") > 0)
        .withColumn("start", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", ((F.col("hi") + 3 * F.col("h")) - F.col("start")) / F.lit(points - 1))
    )
    distinct = vals.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("cnt"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    kernel = F.transform(
        grid,
        lambda i: F.col("cnt")
        * F.exp(-0.5 * F.pow((F.col("start") + i * F.col("step") - F.col("value")) / F.col("h"), 2)),
    )
    contrib = distinct.join(F.broadcast(stats), "metric").select(
        "metric", F.posexplode(kernel).alias("point", "k")
    )
    sums = contrib.groupBy("metric", "point").agg(F.sum("k").alias("s"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return sums.join(F.broadcast(stats), "metric").select(
        "metric",
        F.col("point").cast("int").alias("point"),
        (F.col("start") + F.col("point") * F.col("step")).alias("x"),
        (F.col("s") / norm).alias("density"),
    )
