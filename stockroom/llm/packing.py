"""Packing documents into sequences of fixed length by the harmonic rule.

A document's ids fill whole sequences first. What is left is cut into pieces of
half, a third, a quarter ... of a sequence, so that a piece of class *k* leaves
almost no room when *k* of them share a sequence. A last piece of at most
``SMALL`` ids goes uncut to the class ``capacity // length``. Each class fills its
sequences with exactly *k* pieces, whatever the documents are, so every task packs
its own documents without knowing of the others. The few pieces that a task has
left at its end, fewer than *k* for each class, share sequences by first fit, so a
task leaves about one sequence with room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockroom.llm.common import slices, texts
from stockroom.llm.word_encoding import text_encoder

#: Pieces up to this share of a sequence are not cut any further.
SMALL = 1 / 32
_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def cut_lengths(rest: int, capacity: int) -> list[tuple[int, int]]:
    """Pieces (length, class) for the last ``rest`` < ``capacity`` ids of a document."""
    out = []
    while rest > capacity * SMALL:
        k = capacity // (rest + 1) + 1
        out.append((capacity // k, k))
        rest -= capacity // k
    return [*out, (rest, capacity // rest)] if rest else out


class HarmonicPacker:
    """Fills sequences with pieces and yields ``(piece, sequence, offset)`` as each is complete."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece, length in pieces:
            yield piece, self.next, offset
            offset += length
        self.next += 1

    def add(self, piece, length: int, k: int) -> Iterator[tuple]:
        held = self.open.setdefault(k, [])
        held.append((piece, length))
        if len(held) == k:
            yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        rest = sorted((x for held in self.open.values() for x in held), key=lambda x: -x[1])
        shared: list[list] = []  # [room, pieces]
        for x in rest:
            place = next((s for s in shared if s[0] >= x[1]), None)
            if place is None:
                shared.append(place := [self.capacity, []])
            place[0] -= x[1]
            place[1].append(x)
        self.open = {}
        for _, pieces in shared:
            yield from self._close(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    keeps_space: bool = True,
    capacity: int = 1024,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns a row per piece: the document, where the piece starts in the document's
    ids and how many it has, their crc32 as little-endian unsigned 32-bit integers,
    the document's number of ids (the end id included), and the piece's sequence and
    place there. ``with_ids`` adds the ids themselves as binary column ``ids``.

    A null or empty text is a document of one id, the end id. Repeated rows are
    packed each on their own. Other columns are ignored; an empty table gives no
    rows. Sequences are numbered by task: read ``docs`` from stored files, whose
    order a repeated task finds again.
    """
    end = end_id.to_bytes(4, "little")
    tails = [cut_lengths(r, capacity) for r in range(capacity)]
    names = [x.split()[0] for x in _SCHEMA.split(", ")]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, keeps_space)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)

        def batch(placed: list[tuple]) -> pa.RecordBatch:
            columns = [[*x] for x in zip(*((*p[:5], s, o, *p[5:]) for p, s, o in placed))]
            types = [pa.int64()] * 7 + [pa.binary()] * with_ids
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names + ["ids"] * with_ids)

        for part in slices(batches, "text"):
            placed: list[tuple] = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts(part))):
                ids += end
                n, start = len(ids) // 4, 0
                for length, k in [(capacity, 1)] * (n // capacity) + tails[n % capacity]:
                    own = ids[4 * start : 4 * (start + length)]
                    piece = (doc, start, length, zlib.crc32(own), n, *([own] * with_ids))
                    placed += packer.add(piece, length, k)
                    start += length
            if placed:
                yield batch(placed)
        if placed := [*packer.finish()]:
            yield batch(placed)

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA + ", ids binary" * with_ids)
