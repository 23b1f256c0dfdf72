"""Byte-pair encoding and decoding with an automaton of frequent words.

The corpus's frequent words are compiled, with their ids, into a minimal acyclic
transducer: words share prefixes and suffixes, and the arcs of a word's path add up to
its number, which leads to its ids. The compiled file goes to every executor once and
is memory-mapped there, so all workers of a machine share it. Words outside the
lexicon are merged exactly; the lexicon's size changes the speed, never the result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import remember_in, slices, stored, texts
from stockroom.llm.word_encoding import WordMerger, lower

#: Words in the lexicon: the most frequent ones of the corpus.
LEXICON_WORDS = 65_536
#: Words remembered per worker; past it the memory starts afresh.
REMEMBERED_WORDS = 600_000


def words_of(text: str) -> list[str]:
    """Text between spaces and line ends; other white space is left to the merger."""
    return lower(text).replace("\n", " ").split(" ")


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words over all of ``docs``, at most ``n``.

    Words are taken by classes of about equal frequency, as long as a whole class fits, so
    that no more than ``n`` words reach the driver from however many tasks.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        batch = lambda: pa.record_batch([pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())], names=["word", "n"])
        for part in slices(batches, "text"):
            for text in texts(part):
                found.update(words_of(text))
            if len(found) > REMEMBERED_WORDS:
                yield batch()
                found.clear()
        yield batch()

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where("n > 1 and word != ''").withColumn("class", F.floor(F.log2("n") * 16)), "word-counts")
    classes = counts.groupBy("class").count().orderBy(F.desc("class")).collect()  # 16 for each doubling
    fitting = [r["class"] for r, total in zip(classes, accumulate(r["count"] for r in classes)) if total <= n]
    return [r.word for r in counts.where(F.col("class") >= fitting[-1]).select("word").collect()] if fitting else []


class Lexicon:
    """A minimal acyclic transducer over UTF-8 bytes.

    ``arcs`` holds ``state * 256 + byte`` in ascending order, with the state each arc
    leads to and the number of words passed over by taking it.
    """

    FIELDS = ("arcs", "to", "skip", "final", "first", "ids")

    def __init__(self, **arrays: np.ndarray):
        self.arcs, self.to, self.skip, self.final, self.first, self.ids = (arrays[f] for f in self.FIELDS)

    @classmethod
    def compile(cls, entries: dict[str, np.ndarray]) -> Lexicon:
        """Build from words and their ids, sharing equal suffixes as soon as they are complete."""
        words = sorted((w.encode(), x) for w, x in entries.items())
        register: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        accepted: list[int] = []  # words that can still be completed from each state
        path: list[list] = [[False, []]]  # states of the last word that are still open: [final, arcs]

        def freeze(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = register.setdefault(key := (final, tuple(arcs)), len(states))
                if state == len(states):
                    states.append(key)
                    accepted.append(final + sum(accepted[to] for _, to in arcs))
                if path:
                    path[-1][1][-1] = (path[-1][1][-1][0], state)

        last = b""
        for word, _ in words:
            same = len(os.path.commonprefix([last, word]))
            freeze(same + 1)
            for byte in word[same:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = word
        freeze(0)
        table = []
        for state, (final, arcs) in enumerate(states):
            before = int(final)
            for byte, to in arcs:
                # The start state is the last one made; it is numbered 0.
                table.append(((len(states) - 1 - state) << 8 | byte, len(states) - 1 - to, before))
                before += accepted[to]
        columns = np.array(sorted(table), np.int64).reshape(-1, 3).T
        return cls(
            arcs=columns[0],
            to=columns[1],
            skip=columns[2],
            final=np.array([f for f, _ in reversed(states)], np.int64),
            first=np.cumsum([0, *(len(x) for _, x in words)], dtype=np.int64),
            ids=np.concatenate([np.empty(0, np.int64), *(x.astype(np.int64) for _, x in words)]),
        )

    def to_bytes(self) -> bytes:
        arrays = [getattr(self, f) for f in self.FIELDS]
        return np.array([*map(len, arrays)], np.int64).tobytes() + b"".join(x.tobytes() for x in arrays)

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """Open a compiled file without reading it into memory."""
        whole = np.memmap(path, np.int64, mode="r")
        edges = np.cumsum([len(cls.FIELDS), *whole[: len(cls.FIELDS)]])
        return cls(**{f: whole[a:b] for f, a, b in zip(cls.FIELDS, edges, edges[1:])})

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take a step at a time together."""
        size = np.array([*map(len, words)], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        at = np.cumsum(size) - size
        state, number, out = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.full(len(words), -1)
        active, depth = np.arange(len(words)), 0
        while len(active):
            ended = size[active] == depth
            done = active[ended]
            done = done[self.final[state[done]] == 1]
            out[done] = number[done]
            active = active[~ended]
            key = state[active] << 8 | text[at[active] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, key), max(0, len(self.arcs) - 1))
            fits = self.arcs[arc] == key if len(self.arcs) else np.zeros(len(active), bool)
            active, arc = active[fits], arc[fits]
            number[active] += self.skip[arc]
            state[active] = self.to[arc]
            depth += 1
        return out


def share_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile ``words`` and send the file to every executor, present or future. Returns its name."""
    data = Lexicon.compile(dict(zip(words, WordMerger(tokenizer, False).merge(words)))).to_bytes()
    name = f"lexicon-{hashlib.sha256(data).hexdigest()[:24]}.bin"
    if any(sent.endswith(f"/{name}") for sent in spark.sparkContext.listFiles):
        return name  # the session has sent this very file before, and takes a name only once
    path = os.path.join(tempfile.mkdtemp(prefix="stockroom-lexicon-"), name)
    with open(path, "wb") as f:
        f.write(data)
    spark.sparkContext.addFile(path)
    return name


class WordCodec:
    """Encodes texts to lists of ids, and writes ids as the text they stand for."""

    def __init__(self, tokenizer: str, lexicon: Lexicon):
        self.merger, self.lexicon = WordMerger(tokenizer, False), lexicon
        tk = self.merger.tokenizer
        self.pieces = pa.array([f"{tk.id_to_token(i)} " for i in range(tk.get_vocab_size())], pa.large_string())
        self.numerals = pa.array([f"{i} " for i in range(len(self.pieces))], pa.large_string())
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        number = self.lexicon.find([w.encode() for w in words])
        for i in np.flatnonzero(number >= 0).tolist():
            a, b = self.lexicon.first[number[i] : number[i] + 2]
            self.known[words[i]] = self.lexicon.ids[a:b].astype(np.uint32).tobytes()
        new = [words[i] for i in np.flatnonzero(number < 0).tolist()]
        self.known.update(zip(new, (x.tobytes() for x in self.merger.merge(new))))

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        known = remember_in(self.known)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known[""] = b""
        cut = [words_of(t) for t in texts]
        self.learn([*set().union(*cut).difference(known)])
        ids = [b"".join(map(known.__getitem__, words)) for words in cut]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int64)
        return pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.uint32))

    @staticmethod
    def spell(ids: pa.LargeListArray, names: pa.Array) -> list[memoryview]:
        """The ``names`` of each list's ids, joined by a space, in UTF-8. Every name ends in a space."""
        spelled = names.take(ids.values)
        at = np.append(0, np.cumsum(pc.binary_length(spelled), dtype=np.int64))[ids.offsets].tolist()
        text = memoryview(spelled.buffers()[2] or b"")
        return [text[a : max(a, b - 1)] for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def word_codec(tokenizer: str, lexicon: str) -> WordCodec:
    return WordCodec(tokenizer, Lexicon.mapped(SparkFiles.get(lexicon)))


def encode_and_decode(docs: DataFrame, tokenizer: str, with_text: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and decode the ids again.

    ``tokenizer`` defines a vocabulary that marks word ends and drops white space.
    Returns ``doc_id``, ``n_tokens``, and SHA-256 of the decimal ids joined by a space
    and of the decoded text; ``with_text`` adds both texts as ``ids`` and ``decoded``.
    Null and empty texts have no ids. Every input row gives one row.
    """
    lexicon = share_lexicon(docs.sparkSession, frequent_words(docs), tokenizer)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids string, decoded string" * with_text
    names = [x.split()[0] for x in schema.split(", ")]

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_codec(tokenizer, lexicon)
        for part in slices(batches, "text"):
            ids = codec.encode(texts(part))
            spelled = [codec.spell(ids, codec.numerals), codec.spell(ids, codec.pieces)]
            digests = [pa.array([hashlib.sha256(x).hexdigest() for x in one]) for one in spelled]
            whole = [pa.array([str(x, "utf-8") for x in one], pa.string()) for one in spelled] if with_text else []
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.list_value_length(ids), *digests, *whole], names)

    return docs.select("doc_id", "text").mapInArrow(code, schema)
