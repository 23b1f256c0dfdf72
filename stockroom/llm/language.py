"""Language of mixed texts: script ranges, word scores and a Viterbi path.

Words are cut where their script changes and into pieces of bounded length, so that a
paragraph written without spaces counts as much as one with them. Training counts the
three-letter grams of pieces for each language on a bounded sample of labelled documents.
A piece's script leaves only the languages that are written in it; its grams then score
those. A Viterbi path with a penalty for each switch labels spans of pieces, so a quotation
gets its own label and a stray foreign word does not. The document's language is the one
whose spans hold most letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import remember_in, slices, stored, texts

#: Labelled documents that training reads of all languages together, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Documents that it reads of each language in any case, or all if there are fewer.
LANGUAGE_DOCUMENTS = 2_000
#: Least share of some language's grams that a gram must have to be learned. So no language brings
#: more than a million, and which are learned doesn't depend on how many other languages there are.
LEAST_SHARE = 1e-6
#: Log-odds that a span of another language must win to be worth a switch.
SWITCH_PENALTY = 12.0
#: Most that a single piece counts against a language.
WORST_PIECE = -6.0
UNKNOWN = "und"
REMEMBERED_PIECES = 600_000
#: Pieces that are scored at once.
SCORED_PIECES = 1 << 14

#: First and last code point of the letters of each script.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "thai": ((0xE00, 0xE7F),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
}
#: Scripts that put spaces between words, and the most letters of a piece in these and in all others.
SPACED = {"latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "devanagari", "hangul"}
SPACED_LETTERS, UNSPACED_LETTERS = 64, 4
_RANGES = {s: "".join(f"{chr(a)}-{chr(b)}" for a, b in ranges) for s, ranges in SCRIPTS.items()}
#: Matches one piece after the other in a word's letters.
PIECE = "|".join(
    [f"[{r}]{{1,{SPACED_LETTERS if s in SPACED else UNSPACED_LETTERS}}}" for s, r in _RANGES.items()]
    + [f"[^{''.join(_RANGES.values())}]{{1,{UNSPACED_LETTERS}}}"]
)
#: What ``str.split`` takes for white space, as Java writes it.
_SPACE = r"\s\p{Z}\x1c-\x1f\x85"


@lru_cache(maxsize=1)
def script_numbers() -> np.ndarray:
    """The script of every code point by its place in ``SCRIPTS``, one more for other letters, -1 for what is no letter."""
    letter = np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool)
    table = np.where(letter, len(SCRIPTS), -1).astype(np.int8)
    for i, ranges in enumerate(SCRIPTS.values()):
        for a, b in ranges:
            table[a : b + 1][letter[a : b + 1]] = i
    return table


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _keys(before: np.ndarray, letter: np.ndarray, after: np.ndarray) -> np.ndarray:
    return before << 42 | letter << 21 | after


def cut_words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of ``words`` as code points, the word of each, and where pieces start, cut as by ``PIECE``."""
    codes = _codes("\n".join(words).lower())
    script, word = script_numbers()[codes], np.cumsum(codes == ord("\n"))
    letter = script >= 0
    codes, script, word = codes[letter], script[letter], word[letter]
    runs = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(script, prepend=-1) != 0))
    place = np.arange(len(codes)) - np.repeat(runs, np.diff(runs, append=len(codes)))
    most = np.array([SPACED_LETTERS if s in SPACED else UNSPACED_LETTERS for s in [*SCRIPTS, "other"]])
    return codes, word, np.flatnonzero(place % most[script] == 0)


class LanguageModel:
    """Scores the pieces of words for each language, and remembers them."""

    def __init__(self, languages: tuple[str, ...], grams: tuple[tuple[str, tuple[int, ...]], ...]):
        self.languages = languages
        counts = np.array([c for _, c in grams], np.float64).reshape(len(grams), len(languages))
        letters = _codes("".join(g for g, _ in grams)).reshape(-1, 3)
        keys = _keys(*letters.T)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)  # the last row is for other grams
        likely = np.concatenate([counts[order], np.zeros((1, len(languages)))]) + 0.5
        self.weights = np.log(likely / likely[:-1].sum(0))
        written = np.zeros((len(SCRIPTS) + 1, len(languages)))
        np.add.at(written, script_numbers()[letters[:, 1]], counts)
        self.allowed = written > 0.01 * (written.sum(0) + 1)
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(languages)), np.float32)
        #: For each row of ``table``: letters, letters in a script of some language, and pieces of the word that starts there.
        self.sizes = np.zeros((0, 3), np.int64)

    def score(self, codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each language given each piece alone, and whether any is written in its script."""
        before, after = np.roll(codes, 1), np.roll(codes, -1)
        before[start], after[start - 1] = ord("^"), ord("$")
        keys = _keys(before, codes, after)
        fits = self.allowed[script_numbers()[codes[start]]]
        written, scores = fits.any(1), np.zeros(fits.shape, np.float32)
        fits[~written] = True
        ends = np.append(start, len(codes))
        for a in range(0, len(start), SCORED_PIECES):
            b = min(a + SCORED_PIECES, len(start))
            own = keys[ends[a] : ends[b]]
            rows = np.searchsorted(self.keys, own)
            rows[self.keys[rows] != own] = len(self.keys) - 1
            total = np.add.reduceat(self.weights[rows], start[a:b] - start[a])
            total[~fits[a:b]] = -np.inf
            total -= total.max(1, keepdims=True)
            scores[a:b] = np.maximum(total - np.log(np.exp(total).sum(1, keepdims=True)), WORST_PIECE)
        scores[~written] = 0
        return scores, written

    def lookup(self, words: list[list[str]]) -> list[np.ndarray]:
        """For each text the rows of ``table`` and ``sizes`` where its words start."""
        if not remember_in(self.known) or len(self.sizes) > REMEMBERED_PIECES:
            self.known.clear()
            self.table, self.sizes = self.table[:0].copy(), self.sizes[:0].copy()
        if new := [*set().union(*words).difference(self.known)]:
            codes, word, start = cut_words(new)
            n = np.bincount(word[start], minlength=len(new))
            row = np.arange(len(start)) + np.cumsum(n == 0)[word[start]]  # a word without letters has a row too
            n = np.maximum(n, 1)
            first = np.cumsum(n) - n
            self.known.update(zip(new, (first + len(self.sizes)).tolist()))
            scores, sizes = np.zeros((n.sum(), len(self.languages)), np.float32), np.zeros((n.sum(), 3), np.int64)
            if self.languages and len(start):
                scores[row], written = self.score(codes, start)
                sizes[row, 0] = np.diff(start, append=len(codes))
                sizes[row, 1] = sizes[row, 0] * written
            sizes[first, 2] = n
            self.table, self.sizes = np.concatenate([self.table, scores]), np.concatenate([self.sizes, sizes])
        return [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) for w in words]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each piece on the path of highest total score, less ``penalty`` a switch."""
    total = scores.sum(0)
    best = int(total.argmax())
    # If no span of another language wins half a switch, no path with switches can win.
    gain = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if (gain - low).max(initial=0) < penalty / 2:
        return np.full(len(scores), best)
    state, back = np.zeros(len(total)), np.empty(scores.shape, np.int16)
    stay = np.arange(len(total))
    for i, s in enumerate(scores.astype(np.float64)):
        top = int(state.argmax())
        back[i] = np.where(state < state[top] - penalty, top, stay)
        state = np.maximum(state, state[top] - penalty) + s
    path, at = np.empty(len(scores), np.int64), int(state.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = int(back[i, at])
    return path


def _of_language(numbers: dict[str, float]) -> Column:
    """The number that belongs to the row's ``lang``."""
    return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("lang")]


def train(docs: DataFrame, learn_from: Column | None = None, sample: int = TRAINING_DOCUMENTS) -> tuple:
    """Languages and gram counts from labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``sample`` rows are read for it, chosen by a hash of ``doc_id``, and more of the
    languages that would have fewer than ``LANGUAGE_DOCUMENTS`` among them.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    size = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not size:
        return (), ()
    share = {x: max(sample / sum(size.values()), LANGUAGE_DOCUMENTS / n) for x, n in size.items()}
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * _of_language(share))
    letters = F.regexp_replace(F.lower("text"), rf"[^\p{{L}}{_SPACE}]+", "")
    words = chosen.select("lang", F.explode(F.split(letters, f"[{_SPACE}]+")).alias("word")).where("word != ''")
    pieces = words.groupBy("lang", "word").count().withColumn("piece", F.explode(F.regexp_extract_all("word", F.lit(PIECE), F.lit(0))))
    padded = pieces.withColumn("piece", F.concat(F.lit("^"), "piece", F.lit("$")))
    cut = F.transform(F.sequence(F.lit(1), F.length("piece") - 2), lambda i: F.substring(F.col("piece"), i, F.lit(3)))
    grams = padded.select("lang", "count", F.explode(cut).alias("gram")).groupBy("gram", "lang").agg(F.sum("count").alias("n"))
    grams = stored(grams, "language-grams")
    total = {r.lang: float(r.n) for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not total:
        return (), ()
    most = F.max(F.col("n") / _of_language(total)).alias("share")
    by_gram = grams.groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"), most)
    found = [(r.gram, r.n) for r in by_gram.where(F.col("share") >= LEAST_SHARE).orderBy("gram").collect()]
    languages = tuple(sorted({x for _, n in found for x in n}))
    return languages, tuple((g, tuple(n.get(x, 0) for x in languages)) for g, n in found)


@lru_cache(maxsize=2)
def _model(languages: tuple, grams: tuple) -> LanguageModel:
    return LanguageModel(languages, grams)


def identify(docs: DataFrame, model: tuple, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of every text of ``docs`` (``doc_id``, ``text``), from ``model`` of :func:`train`.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: the share of letters in spans of
    that language, times how certain the words of those spans make it) and
    ``spans`` (``lang``, ``start`` and ``n_words``, words being separated by white space).
    A word in which the language changes belongs to the spans on both sides. Letters in a
    script that no learned language is written in count for none; a text with only such
    letters gets the first learned language with score 0 and no spans. Null texts and texts
    without letters are ``und`` with score 0, and so is every text if nothing was learned.
    Every input row gives one row.
    """
    languages, grams = model
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, start: int, n_words: int>>"
    types = [pa.int64(), pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())]))]

    def label(words: list[str], rows: np.ndarray, m: LanguageModel) -> tuple:
        letters, written, n = m.sizes[rows].T
        word = None
        if n.max(initial=1) > 1:  # some words have several pieces, in rows that follow each other
            word = np.repeat(np.arange(len(n)), n)
            rows = np.arange(len(word)) + np.repeat(rows - np.cumsum(n) + n, n)
            letters, written, _ = m.sizes[rows].T
        if not languages or not written.any():
            return languages[0] if languages and letters.any() else UNKNOWN, 0.0, []
        scores = m.table[rows]
        path = best_path(scores, penalty)
        held = np.bincount(path, weights=written, minlength=len(languages))
        best = int(held.argmax())
        total = scores[path == best].sum(0, dtype=np.float64)
        certain = 1 / np.exp(np.minimum(total - total[best], 50)).sum()
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        at = [(a, b - 1) if word is None else (int(word[a]), int(word[b - 1])) for a, b in zip(edges, edges[1:])]
        spans = [{"lang": languages[path[e]], "start": a, "n_words": b - a + 1} for e, (a, b) in zip(edges, at)]
        return languages[best], float(held[best] / letters.sum() * certain), spans

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = _model(languages, grams)
        for part in slices(batches, "text"):
            words = [x.split() for x in texts(part)]
            found = [label(w, r, m) for w, r in zip(words, m.lookup(words))]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(identified, schema)
