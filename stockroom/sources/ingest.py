"""Loading raw exports into stored tables: check, quarantine, merge by key.

Exports are re-sent and overlap earlier ones, so a load must be idempotent:
loading the same export twice, or again after an interrupted run, leaves the
stored table as one load would. Without a transactional table format this is
done with partitioned Parquet tables and a keyed merge:

1. Rows failing a rule go to a quarantine table with the reasons.
2. The clean rows are merged into the stored table by key: the partitions
   the new rows fall in, and the partitions their keys lived in so far, are
   recomputed as (stored rows whose key is not reloaded) ∪ (new rows).
   A partition whose last row has moved away gets a placeholder row without
   keys, since an overwrite leaves partitions alone that get no row;
   :func:`read_merged` skips it.
3. The recomputed partitions are checkpointed (so the write does not read
   the files it replaces) and written with dynamic partition overwrite; all
   other partitions are untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.writers import write_partitioned
from stockroom.storage import ensure_checkpoint_dir, source_tag


def drop_copies(rows: DataFrame) -> DataFrame:
    """One of each set of equal rows.

    Rows are dealt out first: copies are few, so looking for them in each input
    split would hold nearly the whole split in memory and shuffle as many rows.
    """
    return rows.repartition(*rows.columns).dropDuplicates()


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into clean ones and quarantined ones with a ``reason`` column.

    ``rules`` are (reason, failing-condition) pairs; a row failing several
    gets all their reasons, comma-separated. A NULL condition counts as
    passing.
    """
    reasons = F.concat_ws(
        ",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules]
    )
    tagged = df.withColumn("reason", reasons)
    clean = tagged.filter(F.col("reason") == "").drop("reason")
    bad = tagged.filter(F.col("reason") != "")
    return clean, bad


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)


def _read_existing(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    try:
        return spark.read.schema(ddl).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_merged(path: str, like: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of a merged table, with the columns of ``like``; it may have no rows."""
    return like.sparkSession.read.schema(_ddl(like)).parquet(path).filter(F.col(keys[0]).isNotNull())


def merge_partitions(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> None:
    """Upsert ``rows`` into the partitioned table at ``path`` by ``keys`` (never NULL; new rows win)."""
    stored = _read_existing(spark, path, _ddl(rows))
    if stored is None:
        merged = rows
    else:
        stored = stored.filter(F.col(keys[0]).isNotNull())
        new_keys = rows.select(*keys).distinct()
        touched = (
            rows.select(*partition_by)
            .unionByName(stored.join(new_keys, list(keys), "left_semi").select(*partition_by))
            .distinct()
        )
        kept = stored.join(touched, list(partition_by), "left_semi").join(new_keys, list(keys), "left_anti")
        merged = kept.unionByName(rows.select(*stored.columns))
        emptied = touched.join(merged.select(*partition_by).distinct(), list(partition_by), "left_anti")
        merged = merged.unionByName(emptied, allowMissingColumns=True)
    ensure_checkpoint_dir(spark)
    write_partitioned(merged.checkpoint(eager=True), path, partition_by)


def write_quarantine(bad: DataFrame, path: str, source: str) -> None:
    """Store the rejected rows of the export in folder ``source``, replacing only that export's."""
    bad.write.mode("overwrite").parquet(f"{path}/export={source_tag(source)}")
