"""Number of greedy word pieces of a text, without building the pieces.

The vocabulary becomes a trie. Every node also knows how many pieces the longest-match
rule has settled when no further character fits, and at which node it goes on with
what is left. So a word is read once, byte by byte, in time linear in its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.common import remember_in, slices, texts

#: Words remembered per worker; past it the memory starts afresh.
REMEMBERED_WORDS = 1_000_000
_WORD = re.compile(r"[^\x20\x09-\x0d]+")
_NONE = -1


class PieceCounter:
    """Counts pieces of words; ``starts`` may begin a word and ``others`` continue it."""

    def __init__(self, starts: Iterable[bytes], others: Iterable[bytes]):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node; node 0 begins a word, node 1 continues it
        children: list[list[tuple[int, int]]] = [[], []]
        final = [False, False]
        for root, pieces in ((0, starts), (1, others)):
            for piece in filter(None, pieces):
                at = root
                for byte in piece:
                    if (to := self.step.get(at << 8 | byte)) is None:
                        to = self.step[at << 8 | byte] = len(children)
                        children[at].append((byte, to))
                        children.append([])
                        final.append(False)
                    at = to
                final[at] = True
        self.rest, self.settled = [_NONE] * len(children), [0] * len(children)
        level = [0, 1]
        while level:
            for parent in level:
                for byte, node in children[parent]:
                    if final[node]:
                        self.rest[node], self.settled[node] = 1, 1
                        continue
                    at, count = self.rest[parent], self.settled[parent]
                    while at != _NONE and at << 8 | byte not in self.step:
                        count += self.settled[at]
                        at = self.rest[at]
                    if at != _NONE:
                        self.rest[node], self.settled[node] = self.step[at << 8 | byte], count
            level = [node for parent in level for _, node in children[parent]]

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 if the vocabulary cannot spell it (one unknown piece)."""
        at, count, step = 0, 0, self.step
        for byte in word:
            while (to := step.get(at << 8 | byte)) is None:
                count += self.settled[at]
                at = self.rest[at]
                if at == _NONE:
                    return 1
            at = to
        while at > 1:
            count += self.settled[at]
            at = self.rest[at]
        return 1 if at == _NONE else count


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def piece_counter(tokenizer: str) -> tuple[PieceCounter, dict[str, int]]:
    """The worker's counter for a byte-level vocabulary, and its memory of words."""
    alphabet = byte_alphabet()
    pieces = [bytes(alphabet[c] for c in x) for x in json.loads(tokenizer)["model"]["vocab"] if all(c in alphabet for c in x)]
    return PieceCounter([x for x in pieces if x[:1] == b" "], [x for x in pieces if x[:1] != b" "]), {}


def count_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Words and greedy word pieces of every text of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` defines a byte-level vocabulary; its pieces that begin with a space
    start a word, the others continue one. Returns ``doc_id``, ``n_words`` and
    ``n_tokens``, a row per input row; null and empty texts have none of either.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = piece_counter(tokenizer)
        for part in slices(batches, "text"):
            words = [_WORD.findall(x) for x in texts(part)]
            if len(remember_in(known)) > REMEMBERED_WORDS:
                known.clear()
            known.update((w, counter.count(b" " + w.encode())) for w in set().union(*words).difference(known))
            n = [sum(map(known.__getitem__, w)) for w in words]
            yield pa.record_batch([part.column("doc_id"), pa.array([*map(len, words)], pa.int64()), pa.array(n, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")
