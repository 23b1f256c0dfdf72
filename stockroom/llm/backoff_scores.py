"""Stupid-backoff scores of documents under the rest of their corpus.

Every word is scored by how often it follows the words before it elsewhere. If it never
does, fewer words before it are looked at, at a discount each time, down to the share of
the word alone. "Elsewhere" leaves out the document itself; otherwise every n-gram of the
corpus would know itself.

Documents are dealt into blocks of about equal text size by a hash of their id. Each block counts
its n-grams once, so a frequent n-gram has one count for each block. The counts are dealt
by n-gram hash, packed into a row for each block and bucket, and summed there; n-grams
that occur once in the whole corpus end there, as nobody else can use them. What is left goes back to the blocks that asked and joins the
n-grams of their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import hashed_words, slices, stored

#: Text of a block, on average; what a task holds at once grows with it, not with the corpus.
BLOCK_BYTES = 20_000_000
BACKOFF = 0.4
#: Occurrences that a word unknown elsewhere counts for.
UNKNOWN_COUNT = 0.5
#: The row that carries the number of words of a block, and of the corpus once summed.
_ALL = 0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_grams(docs: pa.Table, order: int) -> Iterator[list[np.ndarray]]:
    """Hashes of each text's words, word pairs and so on up to ``order`` words, ASCII letters lower-cased."""
    for part in slices(docs.to_batches(), "text"):
        for words in hashed_words(part):
            words |= np.uint64(1)  # never the number of the row for all words
            grams = [words]
            for n in range(1, order):
                start = grams[-1][:-1]
                grams.append((start * _MIX ^ (start >> np.uint64(29)) ^ words[n:]) * _MIX | np.uint64(1))
            yield [x.view(np.int64) for x in grams]


def _bytes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which the shuffle compresses better."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _packed(by: str, fixed: str, key: np.ndarray, values: dict[str, np.ndarray], other) -> pa.Table:
    """A row for each value of ``key``, with its n-grams and their counts as arrays of bytes."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    start = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
    arrays = {name: x[order] for name, x in values.items()}
    columns = {by: pa.array(key[start], pa.int32()), fixed: pa.array([other] * len(start), pa.int32())}
    edges = [*zip(start, [*start[1:], len(key)])]
    return pa.table(columns | {name: pa.array([_bytes(x[i:j]) for i, j in edges], pa.binary()) for name, x in arrays.items()})


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0] for x in column.to_pylist()]


def _count_block(docs: pa.Table, buckets: int, order: int) -> pa.Table:
    """The n-grams of a block and how often it has them, a row for each bucket of hashes."""
    grams = [*hashed_grams(docs, order)]
    words = sum(len(x[0]) for x in grams)
    found, n = np.unique(np.concatenate([y for x in grams for y in x]), return_counts=True)
    found, n = np.append(found, _ALL), np.append(n, words)
    bucket = (found.view(np.uint64) >> np.uint64(1)) % np.uint64(buckets)
    return _packed("bucket", "block", bucket.astype(np.int32), {"grams": found, "n": n}, docs.column("block")[0].as_py())


def _sum_bucket(rows: pa.Table) -> pa.Table:
    """Totals of a bucket's n-grams, a row for each block that has some of them."""
    grams = _numbers(rows.column("grams"))
    block = np.repeat(rows.column("block").to_numpy(), [*map(len, grams)])
    gram, n = np.concatenate(grams), np.concatenate(_numbers(rows.column("n")))
    order = np.argsort(gram)
    block, gram, n = block[order], gram[order], n[order]
    start = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
    total = np.repeat(np.add.reduceat(n, start), np.diff(np.append(start, len(gram))))
    keep = (total > 1) | (gram == _ALL)
    return _packed("block", "bucket", block[keep], {"grams": gram[keep], "n": total[keep]}, rows.column("bucket")[0].as_py())


def _score_block(docs: pa.Table, counts: pa.Table, order: int) -> pa.Table:
    gram, total = (np.concatenate(_numbers(counts.column(c))) for c in ("grams", "n"))
    ascending = np.argsort(gram)
    gram, total = gram[ascending], total[ascending]
    corpus = int(total[np.searchsorted(gram, _ALL)])

    def elsewhere(own: np.ndarray) -> np.ndarray:
        found, inverse, n = np.unique(own, return_inverse=True, return_counts=True)
        at = np.minimum(np.searchsorted(gram, found), len(gram) - 1)
        return (np.where(gram[at] == found, total[at], n) - n)[inverse]

    sizes, scores = [], []
    for grams in hashed_grams(docs, order):
        size = len(grams[0])
        shorter = elsewhere(grams[0])
        share = np.maximum(shorter, UNKNOWN_COUNT) / max(1, corpus - size)
        for n, longer in enumerate(map(elsewhere, grams[1:]), 1):
            share[n:] = np.where(longer > 0, longer / np.maximum(shorter[:-1], 1), BACKOFF * share[n:])
            shorter = longer
        sizes.append(size)
        scores.append(float(np.log(share).sum()))
    mean = [s / n if n else None for s, n in zip(scores, sizes)]
    return pa.table(
        [docs.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(scores, pa.float64()), pa.array(mean, pa.float64())],
        names=["doc_id", "n_words", "log_score", "mean_log_score"],
    )


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by stupid backoff over n-grams of up to ``order`` words.

    Returns ``doc_id``, ``n_words``, ``log_score`` (sum of the words' natural logarithms)
    and ``mean_log_score`` (null without words). Null and empty texts score 0 over 0
    words. Copies know each other, so they score high. Every input row gives one row,
    an empty table none. A text is scored whole, however long it is.
    """
    if order < 1:
        raise ValueError(f"n-grams need at least one word, not {order}")
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")
    dealt = docs.select("doc_id", "text", block.alias("block"))
    counted = dealt.groupBy("block").applyInArrow(
        lambda rows: _count_block(rows, 4 * blocks, order), "bucket int, block int, grams binary, n binary"
    )
    asked = stored(counted.groupBy("bucket").applyInArrow(_sum_bucket, "block int, bucket int, grams binary, n binary"), "shared-grams")
    return dealt.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        lambda rows, counts: _score_block(rows, counts, order), "doc_id bigint, n_words bigint, log_score double, mean_log_score double"
    )
