"""A tree of hashes over a set of documents, to prove that a document belongs to it unchanged.

Each document is a leaf. Per source, every :data:`WIDTH` consecutive nodes are hashed into one,
level by level, until one node is left; the sources' last nodes are joined in the same way.

A node is SHA-256 of its children's hexadecimal digests. Such a digest is 64 bytes, exactly one
block of SHA-256, so a parent can keep the state of its hash before each child as 32 bytes.
Folding a replaced document resumes the state before its place: only the replacement and its
right siblings are hashed, on every level. Python's hashes can't be stored half-way, hence the
round function over whole arrays in :func:`compress`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import stored

WIDTH = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _fraction(prime: int, root: int) -> int:
    """The first 32 bits behind the point of the prime's square or cube root."""
    n = prime << 32 * root
    x = int(n ** (1 / root))
    while x**root > n:
        x -= 1
    while (x + 1) ** root <= n:
        x += 1
    return x & 0xFFFFFFFF


_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, p))]
_FIRST = np.array([_fraction(p, 2) for p in _PRIMES[:8]], np.uint32)
_ROUND = np.array([_fraction(p, 3) for p in _PRIMES], np.uint32)


def _mix(x: np.ndarray, *turns: int, shift: int = 0) -> np.ndarray:
    out = x >> shift if shift else np.uint32(0)
    for n in turns:
        out = out ^ (x >> n | x << (32 - n))
    return out


def compress(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states (n × 8) after one more block each (n × 16 words)."""
    words = list(np.ascontiguousarray(block.T))
    for i in range(16, 64):
        words.append(words[i - 16] + _mix(words[i - 15], 7, 18, shift=3) + words[i - 7] + _mix(words[i - 2], 17, 19, shift=10))
    a, b, c, d, e, f, g, h = start = np.ascontiguousarray(state.T)
    for word, constant in zip(words, _ROUND):
        new = h + _mix(e, 6, 11, 25) + (g ^ e & (f ^ g)) + constant + word
        d, h, g, f, e = c, g, f, e, d + new
        a, b, c = new + _mix(a, 2, 13, 22) + (a & b | c & (a | b)), a, b
    return (start + np.stack([a, b, c, d, e, f, g, h])).T


_HEX = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), np.uint16)


def _block(digests: np.ndarray) -> np.ndarray:
    """Digests (n × 32 bytes) in hexadecimal, as blocks."""
    return _HEX[digests].view(">u4").astype(np.uint32)


def _close(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (n × 32 bytes) of hashes that have taken ``blocks`` blocks each."""
    end = np.zeros((len(state), 16), np.uint32)
    end[:, 0], end[:, 15] = 1 << 31, blocks * 512
    return np.ascontiguousarray(compress(state, end).astype(">u4")).view(np.uint8)


def _children(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each node's number of children and their digests (n × WIDTH × 32 bytes)."""
    joined = column.to_pylist()
    sizes = np.fromiter(map(len, joined), np.int64, len(joined)) // 32
    digests = np.zeros((len(joined), WIDTH, 32), np.uint8)
    digests[np.arange(WIDTH) < sizes[:, None]] = np.frombuffer(b"".join(joined), np.uint8).reshape(-1, 32)
    return sizes, digests


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of bytes."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _hash_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to nodes with ``children`` the ``states`` before each child and the ``digest``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, children = _children(batch.column("children"))
        state = np.tile(_FIRST, (len(sizes), 1))
        states = np.zeros((len(sizes), WIDTH, 8), ">u4")
        for i in range(int(sizes.max())):
            live = np.flatnonzero(sizes > i)
            states[live, i] = state[live]
            state[live] = compress(state[live], _block(children[live, i]))
        added = {"states": _binary(states.reshape(len(sizes), -1).view(np.uint8)), "digest": _binary(_close(state, sizes))}
        yield pa.record_batch([*batch.columns, *added.values()], names=[*batch.schema.names, *added])


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold each row's ``found`` leaf along its ``path``, and hash the siblings there."""
    for batch in batches:
        path = batch.column("path")
        ends = np.cumsum(np.append(0, path.value_lengths().to_numpy(zero_copy_only=False)))
        slots, states, children = path.flatten().flatten()
        slots, (sizes, children) = slots.to_numpy(), _children(children)
        states = np.frombuffer(b"".join(states.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8)
        lost = np.array([x is None for x in batch.column("found").to_pylist()], bool)
        node = np.frombuffer(b"".join(x or bytes(32) for x in batch.column("found").to_pylist()), np.uint8).reshape(-1, 32).copy()
        depth = np.diff(ends)
        for level in range(int(depth.max(initial=0))):
            live = np.flatnonzero(depth > level)
            at = ends[live] + level
            state = compress(states[at], _block(node[live]))
            for right in range(1, WIDTH):
                more = np.flatnonzero(slots[at] + right < sizes[at])
                if len(more):
                    state[more] = compress(state[more], _block(children[at[more], slots[at[more]] + right]))
            node[live] = _close(state, sizes[at])
        places = np.arange(WIDTH)
        others = (places < sizes[:, None]) & (places != slots[:, None])
        siblings = _HEX[children[others]].tobytes()
        cuts = 64 * np.append(0, np.cumsum(sizes - 1))[ends]
        proofs = [hashlib.sha256(siblings[a:b]).digest() for a, b in zip(cuts, cuts[1:])]
        folded = pa.array([None if gone else x.tobytes() for gone, x in zip(lost, node)], pa.binary())
        kept = [c for c in batch.schema.names if c != "path"]
        yield pa.record_batch([*[batch.column(c) for c in kept], folded, pa.array(proofs, pa.binary())], names=[*kept, "folded_root", "proof"])


def leaf_digest() -> Column:
    """SHA-256 of a document's fields, each ``-`` if null, else its length in bytes, a colon and its value."""
    values = [F.col(c).cast("string") for c in FIELDS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their number ``i`` in their ``tree``, by ``order``, and the tree's size ``n``.

    Rows are sorted over all tasks by range, so a large tree has many tasks. Only the
    number of rows that a task holds of a tree is summed across tasks.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("here"))
    tree = Window.partitionBy("tree")
    parts = parts.withColumn("before", F.sum("here").over(tree.orderBy("part")) - F.col("here")).withColumn("n", F.sum("here").over(tree))
    placed = ranged.join(parts, ["tree", "part"]).withColumn("i", F.col("at") - F.col("first") + F.col("before"))
    return placed.drop("at", "part", "first", "here", "before")


def _grow(leaves: DataFrame, folder: str) -> None:
    """Write all levels above ``leaves`` (``tree``, ``i``, ``n``, ``digest``) to ``folder``."""
    spark, level, nodes = leaves.sparkSession, 0, leaves
    nodes.select("tree", "i", "n", "digest").where("n = 1").withColumns({"children": F.lit(None).cast("binary"), "states": F.lit(None).cast("binary")}).write.parquet(f"{folder}/level=0")
    size = nodes.agg(F.max("n")).first()[0] or 0
    while size > 1:
        level, size = level + 1, -(-size // WIDTH)
        up = nodes.where("n > 1").groupBy("tree", F.expr(f"i div {WIDTH}").alias("i"), F.expr(f"(n + {WIDTH - 1}) div {WIDTH}").alias("n"))
        joined = F.array_sort(F.collect_list(F.struct(F.col("i").alias("place"), F.hex("digest").alias("digest"))))
        up = up.agg(F.unhex(F.array_join(F.transform(joined, lambda c: c["digest"]), "")).alias("children"))
        up.mapInArrow(_hash_nodes, "tree string, i bigint, n bigint, children binary, states binary, digest binary").write.parquet(f"{folder}/level={level}")
        nodes = _level(spark, folder, level)


_NODES = "tree string, i bigint, n bigint, digest binary, children binary, states binary"


def _level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    return spark.read.schema(_NODES).parquet(f"{folder}/level={level}")


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The levels of the trees in ``folder``; level 0 holds the leaves of trees without any other."""
    found = spark.read.schema(f"{_NODES}, level int").parquet(folder).agg(F.max("level")).first()[0] or 0
    return [_level(spark, folder, i) for i in range(found + 1)]


_PATH = "array<struct<slot: bigint, state: binary, children: binary>>"


def _paths(levels: list[DataFrame], tops: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` to the top: place, state and children on every level.

    ``tops`` has each ``tree``'s path above its top, and columns to hand down. Paths run
    down from parents to at most WIDTH children each; the leaves meet their first parent
    last, so no path is shuffled for every leaf.
    """

    def extended(slot: Column) -> Column:
        state = F.substring("states", (slot * 32 + 1).cast("int"), F.lit(32))
        step = F.struct(slot.alias("slot"), state.alias("state"), F.col("children").alias("children"))
        return F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat(F.array(step), F.col("path")))

    handed = [c for c in tops.columns if c != "tree"]
    above = None
    for nodes in reversed(levels[1:]):
        reached = nodes.where("n = 1").join(tops, "tree")
        if above is not None:
            reached = reached.unionByName(nodes.where("n > 1").join(above, ["tree", "i"]))
        slots = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr("octet_length(children) div 32 - 1")))
        below = reached.withColumn("slot", slots).withColumn("path", extended(F.col("slot")))
        above = below.select("tree", (F.col("i") * WIDTH + F.col("slot")).alias("i"), *handed)
    first = levels[0].join(tops, "tree")
    if len(levels) > 1:
        first = first.unionByName(reached)
    first = first.select("tree", F.col("i").alias("run"), "children", "states", *handed)
    met = leaves.withColumn("run", F.expr(f"i div {WIDTH}")).join(first, ["tree", "run"])
    return met.withColumn("path", extended(F.col("i") % WIDTH)).drop("run", "children", "states")


def write_manifest(docs: DataFrame, folder: str) -> None:
    """Write the tree of ``docs`` (the columns of :data:`FIELDS`) to ``folder``, a new folder that all executors reach.

    Leaves of a source follow their ``doc_id``, nulls first and equal ones by digest; sources
    follow their name, null first. Repeated rows are leaves of their own. An empty table gives
    an empty tree.
    """
    tree = F.when(F.col("source").isNotNull(), F.concat(F.lit("."), "source")).otherwise("")
    leaves = stored(docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest")), "manifest-leaves")
    _numbered(leaves, "doc_id", "digest").write.parquet(f"{folder}/leaves")
    spark = docs.sparkSession
    leaves = spark.read.schema("tree string, doc_id bigint, digest binary, n bigint, i bigint").parquet(f"{folder}/leaves")
    _grow(leaves, f"{folder}/documents")
    tops = spark.read.schema(_NODES).parquet(f"{folder}/documents").where("n = 1")
    tops = tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    _numbered(tops, "member").write.parquet(f"{folder}/members")
    members = spark.read.schema("tree string, member string, digest binary, n bigint, i bigint").parquet(f"{folder}/members")
    _grow(members, f"{folder}/sources")


def verify_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Check ``docs`` against the tree in ``folder``, one row for each document of the tree.

    ``leaf``, ``subroot`` (its source's top) and ``root`` are those of the tree, ``proof_sha256``
    is the hash of all siblings from the leaf to the root. ``folded_root`` is the root that
    follows from the document as it is found in ``docs``, and ``verified`` whether it is the
    tree's. A document that is gone, or that has changed and has no ``doc_id`` to find it by,
    has no ``folded_root`` and isn't verified. Of several changed rows with one ``doc_id``
    the one with the smallest digest is folded. Digests are hexadecimal.
    """
    spark = docs.sparkSession
    leaves = spark.read.schema("tree string, doc_id bigint, digest binary, n bigint, i bigint").parquet(f"{folder}/leaves")
    members = spark.read.schema("tree string, member string, digest binary, n bigint, i bigint").parquet(f"{folder}/members")
    source_levels = _levels(spark, f"{folder}/sources")
    roots = [level.where("n = 1").select("tree", F.col("digest").alias("root")) for level in source_levels]
    root = roots[0]
    for more in roots[1:]:
        root = root.union(more)
    tops = _paths(source_levels, root.withColumn("path", F.array().cast(_PATH)), members.withColumnRenamed("digest", "subroot"))
    tops = stored(tops.select(F.col("member").alias("tree"), "subroot", "root", "path"), "manifest-tops")

    present = stored(docs.select("doc_id", leaf_digest().alias("found")), "manifest-found")
    same = present.select(F.col("found").alias("digest")).distinct().withColumn("same", F.lit(True))
    changed = present.where("doc_id is not null").groupBy("doc_id").agg(F.min("found").alias("changed"))
    leaves = leaves.drop("n").join(same, "digest", "left").join(changed, "doc_id", "left")
    leaves = leaves.select("tree", "i", "doc_id", F.col("digest").alias("leaf"), F.when(F.col("same"), F.col("digest")).otherwise(F.col("changed")).alias("found"))
    ways = _paths(_levels(spark, f"{folder}/documents"), tops, leaves).select("doc_id", "leaf", "found", "subroot", "root", "path")
    folded = ways.mapInArrow(_fold, "doc_id bigint, leaf binary, found binary, subroot binary, root binary, folded_root binary, proof binary")
    digests = {"leaf": "leaf", "subroot": "subroot", "root": "root", "proof_sha256": "proof", "folded_root": "folded_root"}
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return folded.select("doc_id", *[F.lower(F.hex(c)).alias(name) for name, c in digests.items()], verified)
