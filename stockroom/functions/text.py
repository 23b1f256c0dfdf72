"""Text predicates evaluated inside the JVM."""

from __future__ import annotations

import re
from itertools import permutations
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as accounting exports write it: optional sign, digits with
# optional thousands commas, optional decimal part, optional exponent; a lone
# sign or decimal point also counts.
NUMERIC_PATTERN = r"^[+-]?((\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\.)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(col: Column | str) -> Column:
    """True when the text, trimmed of spaces, reads as a number; NULL and '' are false."""
    t = F.trim(_col(col))
    return F.coalesce((t != F.lit("")) & t.rlike(NUMERIC_PATTERN), F.lit(False))


def _spellings(letter: str) -> set[str]:
    """All ways to write an accented letter that normalise to the same text."""
    composed = normalize("NFC", letter)
    base, *marks = normalize("NFD", letter)
    found = set()
    for order in permutations(marks):
        for n in range(len(order) + 1):
            found.add(normalize("NFC", base + "".join(order[:n])) + "".join(order[n:]))
    return {x for x in found if normalize("NFC", x) == composed} or {letter}


def contains_folded(col: Column | str, keyword: str) -> Column:
    """Whether the text, lower-cased and in composed normal form, contains ``keyword``; NULL gives false.

    Composed and decomposed spellings match. Different accents, letters of another
    width and invisible characters inside the word do not.
    """
    letters = normalize("NFC", keyword.lower())
    pattern = "".join(f"(?:{'|'.join(sorted(map(re.escape, _spellings(x))))})" for x in letters)
    return F.coalesce(F.lower(_col(col)).rlike(pattern + r"(?!\p{Mn})"), F.lit(False))


def starts_with_return(document_no: Column | str) -> Column:
    """True for return documents, whose number starts with ``SR``."""
    return F.coalesce(F.upper(_col(document_no)).startswith("SR"), F.lit(False))
