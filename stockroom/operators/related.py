"""Closeness of products and the scores that follow from it, worked out block by block.

Customers and products have numbers inside their group or block. A tile holds who
of one group bought what of one block, as two arrays in order of ``who``. Pairs of
products are counted in an array for each two blocks, so no pair is ever a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Cells of an array of counts or scores, and steps done at once: what bounds a task's memory.
CELLS = 8_000_000
#: Runs from this length on are added one by one, which then takes less time than adding many at once.
LONG = 150
LINKS = "source int, target int, links binary"
SCORES = "group int, who int, block int, place int, score long"


def _tiles(table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Group, block, customers and products of each tile."""
    for batch in table.to_batches():
        group, block, who, place = (batch.column(c) for c in ("group", "block", "who", "place"))
        for i in range(len(batch)):
            yield group[i].as_py(), block[i].as_py(), who[i].values.to_numpy(), place[i].values.to_numpy()


def _runs(first: np.ndarray, size: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The places ``first[i]``, ``first[i] + 1``, … of runs of ``size[i]``, for some ``i`` at a time."""
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + CELLS, "right")))
        n = size[at:to]
        yield slice(at, to), n, np.repeat(first[at:to] - (ends[at:to] - n - done), n) + np.arange(ends[to - 1] - done)
        at = to


def _closeness(both: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    exact = np.int64 if both.max(initial=0) <= 3_000_000 else object  # 64 bits hold a million times its square
    both, one, other = (x.astype(exact) for x in (both, one, other))
    return (1_000_000 * both * both // (one * other)).astype(np.int64)


def _packed(one: np.ndarray, other: np.ndarray, closeness: np.ndarray) -> bytes:
    steps = np.diff([one, other], prepend=0)  # small numbers, which take less room
    return zlib.compress(np.concatenate([*steps, closeness]).astype(np.int32).tobytes(), 1)


def _unpacked(links: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    one, other, closeness = np.frombuffer(zlib.decompress(links), np.int32).reshape(3, -1)
    return np.cumsum(one), np.cumsum(other), closeness.astype(np.int64)


def close_products(least_customers: int):
    """For the tiles of two blocks (or one): the links between their products, from either side."""

    def links(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        tiles = {(g, b): (who, place) for g, b, who, place in _tiles(table)}
        bought = {b: np.bincount(np.concatenate([t[1] for (_, x), t in tiles.items() if x == b] or [np.empty(0, int)])) for b in (low, high)}
        width = len(bought[high])
        rows = max(1, CELLS // max(1, width))
        found = []
        for start in range(0, len(bought[low]) if width else 0, rows):
            counts = np.zeros(min(rows, len(bought[low]) - start) * width, np.int64)
            for (group, block), (who, place) in tiles.items():
                if block != low or (group, high) not in tiles:
                    continue
                buyers, others = tiles[group, high]
                here = (place >= start) & (place < start + rows)
                first = np.searchsorted(buyers, who[here])
                row = (place[here].astype(np.int64) - start) * width
                for some, n, at in _runs(first, np.searchsorted(buyers, who[here], "right") - first):
                    np.add.at(counts, np.repeat(row[some], n) + others[at], 1)
            cells = np.flatnonzero(counts >= least_customers)
            one, other = cells // width + start, cells % width
            closeness = _closeness(counts[cells], bought[low][one], bought[high][other])
            linked = (closeness > 0) & ((one != other) | (low != high))
            one, other, closeness = one[linked], other[linked], closeness[linked]
            found.append((low, high, _packed(one, other, closeness)))
            if low != high:
                turned = np.argsort(other, kind="stable")
                found.append((high, low, _packed(other[turned], one[turned], closeness[turned])))
        source, target, packed = zip(*found) if found else ((), (), ())
        return pa.table({"source": pa.array(source, pa.int32()), "target": pa.array(target, pa.int32()), "links": pa.array(packed, pa.binary())})

    return links


def best_scores(top: int):
    """For all tiles of a group and all links into one block: each customer's ``top`` products of that block."""

    def scores(key: tuple[pa.Scalar, ...], table: pa.Table, linked: pa.Table) -> pa.Table:
        group, target = (k.as_py() for k in key)
        tiles = {b: (who, place) for _, b, who, place in _tiles(table)}
        spans = []
        for source, packed in zip(linked["source"].to_pylist(), linked["links"].to_pylist()):
            one, other, closeness = _unpacked(packed)
            if source in tiles and len(one):
                who, place = tiles[source]
                first = np.searchsorted(one, np.arange(int(place.max()) + 2))
                spans.append((who, first[place], first[place + 1] - first[place], other, closeness))
        width = 1 + max((int(other.max()) for *_, other, _ in spans), default=-1)
        customers = 1 + max((int(who[-1]) for who, _ in tiles.values()), default=-1)
        rows = max(1, CELLS // max(1, width))
        found = [np.empty((3, 0), np.int64)]
        for start in range(0, customers if width else 0, rows):
            total = np.zeros((min(rows, customers - start), width), np.int64)
            for who, first, size, other, closeness in spans:
                here = slice(*np.searchsorted(who, (start, start + rows)))
                row, begin, length = who[here].astype(np.int64) - start, first[here], size[here]
                long = length >= LONG
                for i, at, n in zip(row[long].tolist(), begin[long].tolist(), length[long].tolist()):
                    total[i][other[at : at + n]] += closeness[at : at + n]
                row = row[~long] * width
                for some, n, at in _runs(begin[~long], length[~long]):
                    np.add.at(total.reshape(-1), np.repeat(row[some], n) + other[at], closeness[at])
            if target in tiles:
                who, place = tiles[target]
                here = slice(*np.searchsorted(who, (start, start + rows)))
                had = place[here] < width
                total[who[here][had] - start, place[here][had]] = 0
            # Equal scores go by place, which follows the product ids.
            order = total * width + np.arange(width - 1, -1, -1)
            best = np.partition(order, -top, axis=1)[:, -top:] if width > top else order
            who, _ = np.nonzero(best >= width)
            best = best[best >= width]
            found.append(np.stack([who + start, width - 1 - best % width, best // width]))
        who, place, score = np.concatenate(found, axis=1)
        same = lambda x: pa.array(np.full(len(who), x, np.int32))
        return pa.table({"group": same(group), "who": pa.array(who.astype(np.int32)), "block": same(target), "place": pa.array(place.astype(np.int32)), "score": pa.array(score)})

    return scores
