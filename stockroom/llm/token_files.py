"""Token ids of a corpus as Arrow files of equal-length sequences.

The ids of all documents, in ascending ``doc_id`` order and each closed by an end
id, form one long stream, cut into shards. A shard is two Arrow IPC files:

- ``tokens``: record batches with columns ``ids``, a fixed-size list of unsigned
  integers (16 bits where the vocabulary allows), and ``mask``, a fixed-size list of
  booleans that is false on the padding after the shard's last id. Any sequence can
  be read from a memory map without copying or decoding.
- ``documents``: ``doc_id``, ``start`` (within the shard) and ``n_tokens``.

Each task writes files of its own name and reports them only when they are complete;
what an interrupted attempt leaves behind is named by no shard table.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import slices, stored, texts
from stockroom.llm.word_encoding import text_encoder

_SEQUENCES_PER_BATCH = 512
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def arrow_address(folder: str) -> str:
    """The folder's address as Arrow writes it: Spark's name for S3 is ``s3a``."""
    return re.sub("^s3[an]://", "s3://", folder)


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_address(folder)) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class _SequenceFile:
    """Appends ids to an Arrow file as sequences of equal length."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer, self.held, self.n = pa.ipc.new_file(sink, self.schema), [], 0

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n += len(ids)
        if self.n >= (full := self.length * _SEQUENCES_PER_BATCH):
            joined = np.concatenate(self.held)
            whole = self.n - self.n % full
            for a in range(0, whole, full):
                self._write(joined[a : a + full], full)
            self.held, self.n = [joined[whole:].copy()], self.n - whole

    def close(self) -> None:
        if self.n:
            self.held.append(np.zeros(-self.n % self.length, self.dtype))
            self._write(np.concatenate(self.held), self.n)
        self.writer.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, keeps_space: bool = False, end_id: int = 1, length: int = 2048
) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) below ``folder``, a path or address that every executor reaches.

    Returns the stored table of shards: ``shard`` (ascending with ``doc_id``),
    ``tokens`` and ``documents`` (file names), ``n_tokens`` and ``n_documents``.
    A null or empty text has the end id alone. Rows with the same or no ``doc_id``
    each keep their place, nulls first. An empty table gives no shard.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space)
        dtype = np.dtype(np.uint16 if len(encoder.merger.bytes_of) <= 1 << 16 else np.uint32)
        shard, out, at, index = TaskContext.get().partitionId(), None, 0, []
        for part in slices(batches, "text"):
            if out is None:
                files, root = _place(folder)
                files.create_dir(root, recursive=True)
                name = f"{shard:08d}-{uuid.uuid4().hex}"
                sink = files.open_output_stream(f"{root}/{name}.tokens.arrow")
                out = _SequenceFile(sink, length, dtype)
            ids = [np.append(np.frombuffer(x, "<u4"), end_id).astype(dtype) for x in encoder.encode(texts(part))]
            out.append(np.concatenate(ids))
            sizes = np.array([*map(len, ids)], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            index.append(pa.record_batch([part.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=_DOCUMENTS))
        if out is not None:
            out.close()
            sink.close()
            with files.open_output_stream(f"{root}/{name}.documents.arrow") as s, pa.ipc.new_file(s, _DOCUMENTS) as w:
                for x in index:
                    w.write_batch(x)
            row = {"shard": shard, "tokens": f"{name}.tokens.arrow", "documents": f"{name}.documents.arrow", "n_tokens": at, "n_documents": sum(map(len, index))}
            yield pa.RecordBatch.from_pylist([row])

    sorted_docs = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = sorted_docs.mapInArrow(write, "shard bigint, tokens string, documents string, n_tokens bigint, n_documents bigint")
    return stored(shards, "token-shards")


def read_ids(batches, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of an opened tokens file; reads only the batches that hold them."""
    length = batches.schema.field("ids").type.list_size
    full, out = length * _SEQUENCES_PER_BATCH, []
    for b in range(start // full, -(-stop // full)):
        flat = batches.get_batch(b).column("ids").flatten().to_numpy()
        out.append(flat[max(0, start - b * full) : stop - b * full])
    return np.concatenate(out) if len(out) != 1 else out[0]


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """Read every document back from its files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` over the ids as little-endian unsigned 32-bit integers.
    """

    def read(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _place(folder)

        def opened(name: str):
            path = f"{root}/{name}"
            return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)

        for row in (r for b in rows for r in b.to_pylist()):
            with opened(row["tokens"]) as t, opened(row["documents"]) as d:
                tokens, index = pa.ipc.open_file(t), pa.ipc.open_file(d)
                for i in range(index.num_record_batches):
                    part = index.get_batch(i)
                    starts, sizes = part.column("start").to_numpy(), part.column("n_tokens").to_numpy()
                    ids = read_ids(tokens, int(starts[0]), int(starts[-1] + sizes[-1])).astype("<u4")
                    crc = [zlib.crc32(ids[a : a + n]) for a, n in zip((starts - starts[0]).tolist(), sizes.tolist())]
                    yield pa.record_batch(
                        [part.column("doc_id"), pa.array(starts + row["before"]), part.column("n_tokens"), pa.array(crc, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One row for each shard file, so a single task can number them.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    tasks = max(1, shards.count())
    return placed.repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
