"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from stockroom.storage import storage_root

#: Text handled at once inside a task; a single longer document is handled alone.
SLICE_BYTES = 4 << 20
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder below the shared storage folder."""
    return f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The table survives lost executors and cuts the lineage. Shuffle files of the
    job that wrote it are dropped as soon as it has ended.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_json(folder: str | None, name: str) -> str:
    """The definition of a tokenizer; ``folder`` defaults to ``$TOKENIZER_DIR``.

    It is read where the job starts and travels with the tasks: a vocabulary file
    of a few megabytes that does not grow with the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` (text or binary) holds about ``SLICE_BYTES``."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column as Python strings, null as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


_in_use: dict = {}


def remember_in(memory: dict) -> dict:
    """Use ``memory`` for what the worker remembers between tasks; forgets other operators' memory.

    Python workers live on from job to job, so without this the memories of all
    operators of a session would add up.
    """
    global _in_use
    if memory is not _in_use:
        _in_use.clear()
        _in_use = memory
    return memory


#: Words whose hash a worker remembers; past it the memory starts afresh.
REMEMBERED_HASHES = 600_000


class _WordHashes(dict):
    """The hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_HASHES:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def hashed_words(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The hashes of each text's words: ASCII letters lower-cased, cut at ASCII white space."""
    words = [(x or b"").lower().split() for x in batch.column("text").cast(pa.binary()).to_pylist()]
    hash_of = remember_in(_hashes).__getitem__
    return [np.fromiter(map(hash_of, w), np.uint64, len(w)) for w in words]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches that hold whole groups, with the edges of the groups, from rows sorted by ``keys`` (integers)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        first = held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        cut = int(new[-1]) if len(new) else 0
        if first or cut:
            held.append(batch.slice(0, cut))
            yield _joined(held, keys)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _joined(held, keys)


def _joined(parts: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.RecordBatch, list[int]]:
    batch = pa.concat_batches(parts)
    columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
    return batch, [0, *(np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1).tolist(), batch.num_rows]
