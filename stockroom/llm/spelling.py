"""Spelling variants: rare words one letter away from a much more frequent one.

Comparing each word with all others is out of the question, and so is listing all strings
one letter away from it. Instead letters are hashed to a few symbols. Words one edit apart
have reduced words at most one edit apart, so each reduced word is joined with its full
neighbourhood of one edit, which is small over few symbols, and the pairs found are checked
on the original words.

Every pair is generated from one side only. A replaced symbol only grows, and an insertion
into the shorter word is the deletion from the longer one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import slices, stored, texts

#: Symbols that letters are hashed to. More symbols mean more neighbours but fewer false pairs.
SYMBOLS = 8
#: Letters up to which a word travels with each of its neighbours; longer ones are looked up afterwards.
CARRIED_LETTERS = 64
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
# Reduced words are compared as numbers: the sum of symbol times BASE ** place, modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words in ``text``: runs of basic and Latin-1 letters, A-Z lower-cased."""
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{least_letters},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.encode().lower() for w in counts], pa.binary()).cast(pa.string())
        return pa.record_batch([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches, "text"):
            counts.update(chain.from_iterable(map(run.findall, texts(part))))
            if len(counts) > COUNTED_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _neighbourhood(symbols: np.ndarray, alone: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and keys of the reduced words in ``symbols`` (1 to SYMBOLS), and of their neighbours unless ``alone``."""
    power = np.cumprod(np.full(symbols.shape[1], _BASE, np.uint64))
    terms = symbols * power
    whole = terms.sum(1)
    yield np.arange(len(symbols)), whole
    if alone:
        return
    for more in range(1, SYMBOLS):
        row, at = np.nonzero(symbols + np.uint64(more) <= SYMBOLS)
        yield row, whole[row] + np.uint64(more) * power[at]
    last = np.ones(symbols.shape, bool)  # of equal neighbours only the last: deleting either gives the same
    last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
    row, at = np.nonzero(last)
    upto = terms.cumsum(1)[row, at]
    yield row, upto - terms[row, at] + (whole[row] - upto) * _INVERSE


def _reduced(words: DataFrame, alone: bool) -> DataFrame:
    """``key``, ``name``, ``n`` and ``own`` of the reduced words of ``words`` and their neighbours."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "word"):
            letters = part.column("word").to_pylist()
            sizes = np.fromiter(map(len, letters), np.int64, len(letters))
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                codes = np.frombuffer("".join(letters[i] for i in same).encode("utf-32-le"), "<u4").reshape(-1, size)
                for step, (row, key) in enumerate(_neighbourhood((codes % SYMBOLS + 1).astype(np.uint64), alone)):
                    of = pa.array(same[row])
                    own = pa.array(np.full(len(row), step == 0))
                    columns = [pa.array(key.view(np.int64)), part.column("name").take(of), part.column("n").take(of), own]
                    yield pa.record_batch(columns, names=["key", "name", "n", "own"])

    return words.select("word", "name", "n").mapInArrow(reduce, "key bigint, name string, n bigint, own boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``words`` (``word``, ``n``) that differ by one edit, each once, with ``a_n`` and ``b_n``."""
    known = _reduced(words.withColumn("name", F.col("word")), alone=True)
    known = known.select("key", F.col("name").alias("b"), F.col("n").alias("b_n"))

    def found(some: DataFrame) -> DataFrame:
        return _reduced(some, alone=False).withColumnsRenamed({"name": "a", "n": "a_n"}).join(known, "key").drop("key")

    long = F.char_length("word") > CARRIED_LETTERS
    named = words.where(long).withColumn("name", F.sha2("word", 256))
    looked_up = found(named).withColumnRenamed("a", "name").join(named.select("name", F.col("word").alias("a")), "name")
    pairs = found(words.where(~long).withColumn("name", F.col("word"))).unionByName(looked_up.drop("name"))
    # Two words with one reduced word find each other twice.
    return pairs.where((F.levenshtein("a", "b", 1) == 1) & (~F.col("own") | (F.col("a") < F.col("b")))).drop("own")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts there.

    Each round doubles the reach. A form is several times as frequent as its word, so
    chains are short and never closed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        moved = roots.join(onward, "root", "left")
        roots = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """The words of ``docs`` (``text``) with the more frequent spelling that each varies.

    Returns ``word``, its count ``n``, ``n_near`` (words one edit away), ``form`` (the most
    frequent of these, the smallest of equals, if it is at least ``times`` as frequent as the
    word, else null), its count ``form_n``, and ``root``, where following the forms ends (the
    word itself if it has none). Null and empty texts have no words; repeated rows count each
    time; an empty table gives an empty one. A run of letters of any length is one word.
    """
    words = stored(count_words(docs, least_letters, least_count), "spelling-words")
    sides = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    near = near_words(words).select(F.explode(F.array(*sides)).alias("pair")).select("pair.*")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    enough = -F.col("best.col1") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.col1")).alias("form_n"),
    )
    formed = stored(formed, "spelling-forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
