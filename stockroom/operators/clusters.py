"""Groups of similar customers, found without a given segment map."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.storage import ensure_checkpoint_dir


def cluster_customers(values: DataFrame, k: int = 5, starts: int = 5) -> DataFrame:
    """Put each customer into one of ``k`` clusters by recency, frequency and monetary value.

    The three are standardised, the last two after a logarithm. Equal customers
    are one weighted point, so they share a cluster. K-means runs from ``starts``
    different starts and the one with the lowest cost is kept. Cluster 1 has the
    highest mean monetary value. With at most ``k`` different points each is a
    cluster of its own.
    """
    ensure_checkpoint_dir(values.sparkSession)
    monetary = F.log1p(F.greatest("monetary", F.lit(0.0)))
    features = {"x": F.col("recency").cast("double"), "y": F.log1p(F.col("frequency").cast("double")), "z": monetary}
    customers = values.withColumns(features).checkpoint()
    sizes = customers.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in features for f in (F.avg, F.stddev_pop)]).first()

    def standard(c: str):
        mean, spread = sizes[f"{c}_avg"], sizes[f"{c}_stddev_pop"]
        return (F.col(c) - mean) / spread if spread else F.lit(0.0)

    customers = customers.withColumns({c: standard(c) for c in features})
    points = customers.groupBy(*features).agg(F.count("*").cast("double").alias("weight"), F.sum("monetary").alias("money"))
    points = VectorAssembler(inputCols=list(features), outputCol="features").transform(points).checkpoint()
    if points.isEmpty():
        return values.withColumn("cluster", F.lit(None).cast("int"))
    few = [tuple(r) for r in points.select(*features).limit(k + 1).collect()]
    if len(few) <= k:
        grouped = points.withColumn("found", F.xxhash64(*features))
    else:
        fits = [KMeans(k=k, seed=seed, maxIter=50, weightCol="weight", predictionCol="found").fit(points) for seed in range(starts)]
        grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    means = grouped.groupBy("found").agg((F.sum("money") / F.sum("weight")).alias("mean"), F.min("x").alias("x")).collect()  # k rows
    order = sorted(means, key=lambda r: (-r["mean"], r["x"], r["found"]))
    number = F.lit(None)
    for i, r in enumerate(order, 1):
        number = F.when(F.col("found") == r["found"], i).otherwise(number)
    numbered = grouped.select(*features, number.cast("int").alias("cluster"))
    return customers.join(numbered, list(features)).select(*values.columns, "cluster")
