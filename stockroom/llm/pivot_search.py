"""Exact search for the highest inner products with a pivot-distance index.

Every vector gets one more component that gives all of them the same length; then a
higher inner product with a query means a smaller distance. Vectors are filed under their
nearest pivot, sorted by distance from it, and stored as rings of bounded size.

A query is one of the vectors, so it first meets the others of its own ring. The products
found there set a floor, and by the triangle inequality a ring can only hold a product
above it if its distances from the pivot lie within a certain reach. Queries are joined
with the rings in their reach, nothing else is read. There the most promising rings are
opened first, and a query stops when no other can hold anything better than, or equal to,
what it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import stored

#: Pivots: vectors chosen by a hash of their id.
PIVOTS = 64
#: Size of a ring's vectors, and queries that are searched together, at most.
RING_BYTES, QUERIES = 1 << 19, 1024
#: Rings that a task opens at once for a block of queries, on average.
OPENED = 128


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), scaled)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    flat, size = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = flat
    return out


def _number_type(longest: float) -> str:
    """Whole numbers that hold every component of vectors up to this squared length."""
    return "<i2" if longest < 2.0**29 else "<i4" if longest < 2.0**61 else "<i8"


def _looseness(longest: float) -> float:
    """How far a product of doubles may be off: not at all for vectors of usual length."""
    return 0.0 if longest < 2.0**53 else longest * 1e-12


def _floors(ids: np.ndarray, vectors: np.ndarray, at: np.ndarray, k: int, loose: float) -> np.ndarray:
    """What the ``k``-th best product of the vectors ``at`` these places surely reaches within their ring."""
    if len(ids) <= k:
        return np.full(len(at), -np.inf)
    scores = vectors[at] @ vectors.T
    scores[ids[at][:, None] == ids] = -np.inf
    return np.partition(scores, -k)[:, -k] - loose


def build_index(vectors: DataFrame, width: int, longest: float, pivots: np.ndarray, k: int) -> DataFrame:
    """The stored rings of ``vectors`` (``vec_id``, ``v``, ``asked``), with the places and floors of their queries."""
    dtype, loose = _number_type(longest), _looseness(longest)
    limit = max(1, RING_BYTES // max(1, width * np.dtype(dtype).itemsize))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.sqrt(longest - (pivots**2).sum(1))
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(np.float64)
            own = np.sqrt(np.maximum(0, longest - (x**2).sum(1)))
            distance = np.sqrt(np.maximum(0, 2 * (longest - x @ pivots.T - np.outer(own, added))))
            columns = [*batch.columns, pa.array(distance.argmin(1)), pa.array(distance.min(1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "pivot", "distance"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            new = np.flatnonzero(np.diff(pivot)) + 1
            for a, b in zip([0, *new], [*new, batch.num_rows]):
                for i in range(a, b, limit):
                    part = batch.slice(i, min(limit, b - i))
                    ids, x = part.column("vec_id").to_numpy(), _matrix(part.column("v"), width)
                    at = np.flatnonzero(part.column("asked").to_numpy(zero_copy_only=False))
                    distance = part.column("distance").to_numpy()
                    row = {"ring": number, "pivot": int(pivot[i]), "nearest": distance.min(), "farthest": distance.max()}
                    row |= {"ids": ids.tobytes(), "vectors": x.astype(dtype).tobytes(), "query_ids": ids[at].tobytes()}
                    row |= {"query_vectors": x[at].astype(dtype).tobytes(), "floors": _floors(ids, x.astype(np.float64), at, k, loose).tobytes()}
                    yield pa.RecordBatch.from_pylist([row])
                    number += 1

    order = ["pivot", "distance", "vec_id"]
    filed = vectors.mapInArrow(file, "vec_id bigint, v array<bigint>, asked boolean, pivot bigint, distance double")
    schema = "ring bigint, pivot bigint, nearest double, farthest double, ids binary, vectors binary, query_ids binary, query_vectors binary, floors binary"
    return stored(filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(gather, schema), "rings")


def _to_pivots(queries: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances of queries, whose added component is 0, from the pivots."""
    return np.sqrt(np.maximum(0, (queries**2).sum(1)[:, None] + longest - 2 * queries @ pivots.T))


def _margin(longest: float) -> float:
    """Allowance for rounding in distances."""
    return 1e-3 + 1e-7 * longest**0.5


def block_queries(rings: DataFrame, width: int, longest: float, pivots: np.ndarray) -> DataFrame:
    """Stored blocks of queries from neighbouring rings, with the distances ``low`` to ``high`` in their reach, for each pivot."""
    dtype = _number_type(longest)

    def block(number: int, parts: list[dict]) -> pa.RecordBatch:
        joined = {c: b"".join(p[c] for p in parts) for c in ("query_ids", "query_vectors", "floors")}
        x = np.frombuffer(joined["query_vectors"], dtype).reshape(-1, width).astype(np.float64)
        floors = np.frombuffer(joined["floors"])
        at = _to_pivots(x, pivots, longest)
        reach = np.sqrt(np.maximum(0, (x**2).sum(1) + longest + 2 + 2e-12 * longest - 2 * floors))[:, None] + _margin(longest)
        low, high = (at - reach).min(0).tolist(), (at + reach).max(0).tolist()
        return pa.RecordBatch.from_pylist([{"query_block": number, **joined, "low": low, "high": high}])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                more = len(row["floors"]) // 8
                if held and size + more > QUERIES:
                    yield block(number, held)
                    number, held, size = number + 1, [], 0
                held.append(row)
                size += more
        if held:
            yield block(number, held)

    asked = rings.where("octet_length(floors) > 0").select("ring", "query_ids", "query_vectors", "floors")
    schema = "query_block bigint, query_ids binary, query_vectors binary, floors binary, low array<double>, high array<double>"
    return stored(asked.repartitionByRange("ring").sortWithinPartitions("ring").mapInArrow(gather, schema), "query-blocks")


def _search(whole: np.ndarray, own: np.ndarray, floors: np.ndarray, rings: list[dict], pivots: np.ndarray, longest: float, k: int) -> Iterator[tuple]:
    """``(query, vec_id, score)`` of the best ``k`` of ``rings`` for each query, as far as they reach its floor.

    Doubles hold the products of usual vectors exactly. Where they may not, they only choose
    the candidates, and whole numbers give the scores.
    """
    queries, loose = whole.astype(np.float64), _looseness(longest)
    length = (queries**2).sum(1)
    at = _to_pivots(queries, pivots, longest)[:, [r["pivot"] for r in rings]]
    gap = np.maximum(0, np.maximum(at - [r["farthest"] for r in rings], [r["nearest"] for r in rings] - at) - _margin(longest))
    most = (length[:, None] + longest - gap**2) / 2 + 1 + 1e-12 * longest
    worst = floors.copy()
    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
    for r in np.argsort(-most.max(0)):
        todo = np.flatnonzero(most[:, r] >= worst)
        if not len(todo):
            if most[:, r:].size and (most.max(0)[r] < worst.min()):
                break  # all further rings promise less
            continue
        ids = np.frombuffer(rings[r]["ids"], np.int64)
        vectors = np.frombuffer(rings[r]["vectors"], _number_type(longest)).reshape(len(ids), -1).astype(np.int64)
        scores = queries[todo] @ vectors.T.astype(np.float64)
        for q, s in zip(todo, scores):
            good = np.flatnonzero((s >= worst[q] - loose) & (ids != own[q]))
            if len(good) > k:
                good = good[s[good] >= np.partition(s[good], -k)[-k] - loose]
            score = s[good].astype(np.int64) if not loose else vectors[good] @ whole[q]
            if loose and np.abs(s[good]).max(initial=0) >= 2.0**63:
                raise OverflowError(f"the product of vector {own[q]} with another needs more than 64 bits")
            all_s, all_i = np.append(best[q][0], score), np.append(best[q][1], ids[good])
            first = np.lexsort((all_i, -all_s))[:k]
            best[q] = all_s[first], all_i[first]
            if len(first) == k:
                worst[q] = max(worst[q], all_s[first[-1]])
    for q, (s, i) in enumerate(best):
        yield from ((q, int(b), int(a)) for a, b in zip(s, i))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query of ``vectors`` with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become whole numbers
    (:func:`whole_numbers`); vectors that are null or hold a null or non-finite component
    take no part. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, equal
    scores by smaller ``vec_id``, fewer rows where there are fewer vectors. A query skips
    rows with its own id. Vectors of unequal length count as if filled up with zeros. Scores
    are exact; one that 64 bits do not hold stops the search with an error. An empty table
    gives an empty one.
    """
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("v")).where("v is not null and vec_id is not null")
    squared = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    width, longest = usable.agg(F.max(F.size("v")), F.max(squared)).first()
    width, longest = width or 0, longest or 0.0
    if longest >= 2.0**126:
        raise OverflowError("a component needs more than 64 bits")
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r.v + [0] * (width - len(r.v)) for r in chosen], np.float64).reshape(len(chosen), width)
    rings = build_index(usable.withColumn("asked", F.coalesce(is_query, F.lit(False))), width, longest, pivots, k)
    queries = block_queries(rings, width, longest, pivots)

    def find(asked: pa.Table, opened: pa.Table) -> pa.Table:
        found = np.empty((0, 3), np.int64)
        if asked.num_rows and opened.num_rows:
            row = asked.to_pylist()[0]
            own, floors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"])
            whole = np.frombuffer(row["query_vectors"], _number_type(longest)).reshape(len(own), -1).astype(np.int64)
            found = np.array([*_search(whole, own, floors, opened.to_pylist(), pivots, longest, k)], np.int64).reshape(-1, 3)
        slot, other, score = found.T.copy()
        block = np.full(len(slot), row["query_block"] if len(slot) else 0, np.int64)
        query = own[slot] if len(slot) else slot
        return pa.table([block, slot, query, other, score], names=["query_block", "slot", "query_id", "vec_id", "score"])

    # Only the rings' distances and the reach of each block meet here; vectors follow for the pairs that are left.
    reach = queries.select("query_block", F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "reach")).select("query_block", "pivot", "reach.*")
    near = rings.select("ring", "pivot", "nearest", "farthest").join(reach, "pivot").where("nearest <= high and farthest >= low")
    parts = rings.count() // OPENED + 1
    opened = rings.select("ring", "pivot", "nearest", "farthest", "ids", "vectors").join(near.select("ring", F.col("query_block").alias("for_block")), "ring")
    opened = opened.withColumn("part", F.pmod(F.xxhash64("ring"), F.lit(parts)))
    asked = queries.drop("low", "high").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    both = asked.groupBy("query_block", "part").cogroup(opened.groupBy("for_block", "part"))
    found = both.applyInArrow(find, "query_block bigint, slot bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_block", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
