"""Stream sources and the keyed result table that streaming aggregations write to.

Sources are the export folders: every Parquet file, or folder of part files,
whose name matches the table's pattern feeds the stream, in whatever order files
arrive. A streaming aggregation runs in update mode and hands each
micro-batch's changed keys to :func:`keyed_upsert`, which stores them under
the batch id. A replayed batch (after a restart) overwrites its own folder,
so the table is exactly-once; :func:`read_keyed` returns the latest value of
every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.sources.tables import TABLES

BATCH = "batch_id"


def table_ddl(name: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in TABLES[name].items())


def stream_table(
    spark: SparkSession, source_dir: str, name: str, pattern: str | None = None, expected: bool = True
) -> DataFrame:
    """Read table ``name`` in ``source_dir`` as a stream, with the table's schema.

    What matches the pattern may be single files or folders of part files. A file
    counts once, by its path: an export that is sent again needs a new name. Fails
    if nothing matches, rather than ending with an empty result, unless the table isn't
    ``expected`` to have arrived yet.
    """
    source = f"{source_dir.rstrip('/')}/{pattern or f'{name}*.parquet'}"
    if expected and not spark.read.schema(table_ddl(name)).parquet(source).inputFiles():
        raise FileNotFoundError(f"no input file for the stream: {source}")
    return spark.readStream.schema(table_ddl(name)).parquet(source)


def keyed_upsert(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer: store a micro-batch's changed keys under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], ddl: str) -> DataFrame:
    """The latest stored value of every key (NULL keys are keys too)."""
    values = [c for c in columns if c not in keys]
    stored = spark.read.schema(f"{ddl}, {BATCH} bigint").parquet(path)
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
