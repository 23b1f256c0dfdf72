"""Groups of documents whose sets of word n-grams overlap almost wholly.

Two sets of similarity *t* share their first common n-gram within the first
``n - ceil(t n) + 1`` of each, in any order that both follow. The order here puts rare
n-grams before frequent ones, so that most documents meet nobody:

1. One pass counts n-grams into a small table of hashed counters. It only decides which
   n-grams count as frequent, so its collisions cost time, never a link.
2. Equal sets become one representative, however many copies there are.
3. Each representative is indexed under the rare n-grams of its prefix. Where the prefix
   reaches the frequent ones, it is extended by one and indexed under their pairs, as
   the first *two* common n-grams must both lie there. Large sets, with too many pairs,
   are indexed under single frequent n-grams and their size class instead.
4. Documents under one key are compared by a parity bitmap. The bits that differ never
   outnumber the n-grams that differ, so this drops only pairs that cannot link.
5. Whatever is still connected is compared exactly, on the full sets, in blocks.

Tasks report spanning links only, never all pairs of a group, and long lists and large
groups are cut into blocks that meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import hashed_words, slices, stored, whole_groups
from stockroom.llm.components import connected_components

COUNTERS = 1 << 18
#: Sets up to this size index pairs of frequent n-grams, larger ones single n-grams.
PAIRED_SIZE = 128
#: Documents of one key, and n-grams of one group, that a task compares at once.
LIST_BLOCK, SET_BLOCK = 1024, 500_000
_BITS, _MOST_BITS = 1024, 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = (total ^ words[i : len(words) - n + 1 + i]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def shingle_sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word ``n``-grams of each text.

    ASCII letters are lower-cased; words are separated by ASCII white space. A shorter
    text is one n-gram of all its words; without words the set is empty.
    """
    return [np.unique(_shingles(w, min(n, len(w)))) if len(w) else w for w in hashed_words(batch)]


def mark_frequent(docs: DataFrame, n: int) -> np.ndarray:
    """One boolean for each hashed counter: whether its n-grams count as frequent."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, "text"):
            words = np.concatenate(hashed_words(part))  # the few n-grams across two texts do no harm here
            if len(words) >= n:
                total += np.bincount((_shingles(words, n) % np.uint64(COUNTERS)).view(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[counts["counter"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    usual = total.mean()
    return total > usual + 8 * np.sqrt(usual) + 256


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    return ((a * _MIX) ^ (a >> np.uint64(31)) ^ np.uint64(b)) * _MIX


def index_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets every different set that is at least ``percent`` similar."""
    n = len(tokens)
    if n < percent / (100 - percent):
        return tokens[:0]  # even one n-gram more or less is too much
    prefix = n - -(-percent * n // 100) + 1
    often = frequent[tokens % np.uint64(COUNTERS)]
    rare, common = tokens[~often][:prefix], tokens[often]
    left = prefix - len(rare)
    if not left:
        return rare
    keys = [rare]
    if n <= PAIRED_SIZE:
        first, second = np.triu_indices(min(left + 1, len(common)), 1)
        keys.append(_mixed(common[first], common[second]))
    if n > PAIRED_SIZE * percent // 100:
        size_class = int(np.log(n) / np.log(100 / percent) * (1 - 1e-9))  # sets that link are less than a class apart
        keys += [_mixed(common[:left], size_class), _mixed(common[:left], size_class + 1)]
    return np.concatenate(keys)


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """For each of some hash values, whether an odd number of n-grams has it; larger sets have more."""
    width = min(_MOST_BITS, max(_BITS, 1 << len(tokens).bit_length()))
    odd = np.bincount((tokens % np.uint64(width)).view(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap of the same set with ``words`` 64-bit words."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def bitmaps_near(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test for :func:`spanning_links` that no pair of similar sets fails."""
    all_bits = [np.frombuffer(x, np.uint64) for x in bitmaps]
    words = np.array([*map(len, all_bits)])
    tables = {w: np.stack([_folded(x, w) if len(x) >= w else np.resize(x, w) for x in all_bits]) for w in np.unique(words).tolist()}

    def near(i: int, others: np.ndarray) -> np.ndarray:
        n, own = sizes[others], sizes[i]
        fits = (100 * n >= percent * own) & (100 * own >= percent * n)
        for w in np.unique(np.minimum(words[others[fits]], words[i])).tolist():
            at = np.flatnonzero(fits & (np.minimum(words[others], words[i]) == w))
            apart = np.bitwise_count(tables[w][others[at]] ^ tables[w][i]).sum(1, dtype=np.int64)
            fits[at] = apart * (100 + percent) <= (100 - percent) * (n[at] + own)
        return fits

    return near


def spanning_links(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links of every document to the least of those it is connected to.

    ``near(i, others)`` tells which of ``others`` link with ``i``.
    """
    left = np.arange(len(ids))
    while len(left) > 1:
        group, todo, left = [left[0]], [left[0]], left[1:]
        while todo and len(left):
            found = near(todo.pop(), left)
            todo += left[found].tolist()
            group += left[found].tolist()
            left = left[~found]
        root = ids[group].min()
        yield from ((int(x), int(root)) for x in ids[group] if x != root)


def _links_batch(links: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array([*links], np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def _shared(rows: DataFrame, key: str, weight: Column, most: int) -> DataFrame:
    """``rows`` of keys that several documents have, dealt by a hash into blocks that weigh about ``most``.

    Keys are summed before the shuffle and their sizes stored, so that Spark can split the
    join at a key that holds a large share of all rows.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("held"), F.sum(weight).alias("weight")).where("held > 1")
    sizes = stored(sizes.select(key, F.expr(f"cast((weight - 1) div {most} + 1 as int)").alias("blocks")), "group-sizes")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return rows.join(sizes, key).select(key, "doc_id", block.alias("block"), "blocks")


def _meeting(rows: DataFrame, key: str, block: str, blocks: str) -> DataFrame:
    """Copy rows so that any two blocks of a key meet once, under ``key``, ``i`` and ``j``."""
    other = F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other")
    pairs = rows.select("*", other).withColumns({"i": F.least(block, "other"), "j": F.greatest(block, "other")})
    return pairs.drop(block, blocks, "other").repartition(key, "i", "j").sortWithinPartitions(key, "i", "j")


def likely_links(profiles: DataFrame, percent: int) -> DataFrame:
    """Spanning links between representatives that share a key and whose bitmaps are near."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in whole_groups(batches, ["key", "i", "j"]):
            ids, sizes = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            bits = batch.column("bits").to_pylist()

            def links() -> Iterator[tuple[int, int]]:
                for a, b in zip(edges, edges[1:]):
                    yield from spanning_links(ids[a:b], bitmaps_near(sizes[a:b], bits[a:b], percent))

            yield _links_batch(links())

    keys = profiles.select("doc_id", F.explode("keys").alias("key"))
    blocks = _shared(keys, "key", F.lit(1), LIST_BLOCK)
    rows = _meeting(blocks.join(profiles.select("doc_id", "n", "bits"), "doc_id"), "key", "block", "blocks")
    return rows.select("key", "i", "j", "doc_id", "n", "bits").mapInArrow(compare, "a bigint, b bigint")


def exact_links(docs: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """Spanning links between documents of each group (``doc_id``, ``n``, ``root``) that are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in whole_groups(batches, ["root", "i", "j"]):
            ids = batch.column("doc_id").to_numpy()

            def links() -> Iterator[tuple[int, int]]:
                for a, b in zip(edges, edges[1:]):
                    sets = shingle_sets(batch.slice(a, b - a), n)
                    size = np.array([*map(len, sets)])
                    start = np.cumsum(size) - size
                    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
                    mark = np.zeros(codes.max() + 1, np.int64)

                    def near(i: int, others: np.ndarray) -> np.ndarray:
                        fits = (size[others] * 100 >= size[i] * percent) & (size[i] * 100 >= size[others] * percent)
                        tried = others[fits]
                        if not len(tried):
                            return fits
                        mark[own := codes[start[i] : start[i] + size[i]]] = 1
                        inside = np.repeat(start[tried] - np.cumsum(size[tried]) + size[tried], size[tried]) + np.arange(size[tried].sum())
                        both = np.add.reduceat(mark[codes[inside]], np.cumsum(size[tried]) - size[tried])
                        mark[own] = 0
                        fits[fits] = 100 * both >= percent * (size[tried] + size[i] - both)
                        return fits

                    yield from spanning_links(ids[a:b], near)

            yield _links_batch(links())

    blocks = _shared(groups, "root", F.col("n"), SET_BLOCK)
    rows = _meeting(docs.select("doc_id", "text").join(blocks, "doc_id"), "root", "block", "blocks")
    return rows.select("root", "i", "j", "doc_id", "text").mapInArrow(compare, "a bigint, b bigint")


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; ids unique) by links between similar texts.

    Two documents link when ``100 * common >= percent * all`` over their sets of distinct
    word ``n``-grams. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Null texts and texts
    without words have an empty set and link with nothing. Other columns are ignored.
    """
    frequent = mark_frequent(docs, n)
    schema = "doc_id bigint, n bigint, digest binary, keys array<bigint>, bits binary"
    names = [x.split()[0] for x in schema.split(", ")]

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part, n)
            columns = [
                pa.array([*map(len, sets)], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([index_keys(s, frequent, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([*map(parity_bitmap, sets)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names)

    own = docs.select("doc_id", "text")
    profiles = stored(own.mapInArrow(profile, schema), "shingle-profiles")
    copies = profiles.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = profiles.join(copies.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    likely = connected_components(likely_links(first, percent))
    groups = likely.join(profiles.select("doc_id", "n"), likely.node == profiles.doc_id).select("doc_id", "n", "root")
    found = connected_components(exact_links(own, groups, n, percent))
    classes = copies.join(found, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    out = profiles.select("doc_id", "n", "digest").join(classes, "digest", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
