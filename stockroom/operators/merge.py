"""Keyed updates of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Fail when two rows of ``df`` share the key columns."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise ValueError(f"{what} has more than one row for {shown}")


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    column: str,
    value: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Set ``target[column]`` from ``source[value]`` on matching keys, as ``UPDATE … FROM``.

    A matched row takes the source value even when it is NULL; an unmatched
    row (or one failing ``where``) keeps its own. A source with two rows for
    one key is rejected, because the new value would be ambiguous.
    """
    value = value or column
    require_unique(source, keys, "update source")
    src = source.select(*keys, F.col(value).alias("_new"), F.lit(True).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    out = joined.withColumn(column, F.when(hit, F.col("_new")).otherwise(F.col(column)))
    return out.select(*target.columns)
