"""Token ids of whole texts, encoding each different word once per worker.

Both kinds of tokenizer served here never merge across the start of a run of
white space, so a text can be cut there, the different pieces encoded once, and
the ids joined. The result is exactly what the tokenizer gives for the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from stockroom.llm.common import remember_in

#: Words remembered per worker. Past it the memory starts afresh; results do not change.
REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 4096
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEGMENT = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Marks a piece that is encoded as it stands, without a space before it. No valid text holds this character.
_VERBATIM = "\ud800"


class WordMerger:
    """Ids of single words from a ``tokenizers`` definition, many words per call.

    Words are joined before the call, and the ids are dealt out again by the number
    of bytes that each id stands for: both vocabularies write a byte as one character.
    """

    def __init__(self, definition: str, keeps_space: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_space = keeps_space
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.bytes_of = np.array([len(x.removesuffix("</w>")) for x in names], np.int64)

    def alone(self, words: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _length(self, word: str) -> int:
        if word.isascii():
            return len(word)
        return len((word if self.keeps_space else self.tokenizer.normalizer.normalize_str(word)).encode())

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """``words``: without white space or, if spaces are kept, with some at the start only."""
        out: list[np.ndarray] = []
        for a in range(0, len(words), _WORDS_PER_CALL):
            part = words[a : a + _WORDS_PER_CALL]
            ids = self.alone([("" if self.keeps_space else " ").join(part)])[0]
            ends, at = np.cumsum(self.bytes_of[ids]), np.cumsum([*map(self._length, part)])
            cuts = np.searchsorted(ends, at) + 1
            if len(ids) and np.array_equal(ends[np.minimum(cuts, len(ids)) - 1], at):
                out += [ids[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist())]
            else:  # special tokens in the text, or empty words
                out += self.alone(part)
        return out


def lower(text: str) -> str:
    """``text`` in lower case if a vocabulary without capitals gives the same ids for it, else unchanged."""
    small = text.lower()
    return small if small.isascii() or "Σ" not in text and is_normalized("NFC", small) else text


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``keeps_space`` tells whether the vocabulary has pieces that begin with a
    space (byte-level vocabularies) or drops white space altogether.
    """

    def __init__(self, definition: str, keeps_space: bool):
        self.merger = WordMerger(definition, keeps_space)
        self.keeps_space = keeps_space
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        known = remember_in(self.known)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if self.keeps_space:
            cut = [(_VERBATIM + t.replace("\n", " \n")).split(" ") if t else [] for t in texts]
        else:
            cut = [lower(t).replace("\n", " ").split(" ") for t in texts]
        new = set().union(*cut).difference(known)
        if self.keeps_space and (odd := {w for w in new if not w.lstrip(_VERBATIM + "\n") or w[w[0] in _VERBATIM + "\n" :][0].isspace()}):
            # More than one white-space character in a row, or some at an end of the text.
            for i, words in enumerate(cut):
                if not odd.isdisjoint(words):
                    cut[i] = [_VERBATIM + x for x in _SEGMENT.findall(texts[i])]
            new = set().union(*cut).difference(known)
        alone = [w for w in new if w[:1] == _VERBATIM] if self.keeps_space else [""]
        known.update(zip(alone, (x.tobytes() for x in self.merger.alone([w.removeprefix(_VERBATIM) for w in alone]))))
        todo = list(new.difference(alone))
        raw = [w if w[:1] == "\n" else " " + w for w in todo] if self.keeps_space else todo
        known.update(zip(todo, (x.tobytes() for x in self.merger.merge(raw))))
        return [b"".join(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=4)
def text_encoder(definition: str, keeps_space: bool) -> TextEncoder:
    """The worker's encoder, shared by all tasks it runs."""
    return TextEncoder(definition, keeps_space)
