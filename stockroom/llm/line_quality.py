"""Line-first cleaning: judge every line, drop the bad ones, then judge what is left.

A line fails if it

- lacks punctuation: it has no sentence end, or decoration takes its place
  (``***``, ``$$$``, ``!!`` after every word),
- is navigation: separators make up a good part of it,
- is boilerplate: a short line with a stock phrase of web pages.

A document is rejected if the lines that failed held too much of its text. Before
that, a few plain measures of length and repetition reject a document as a whole.
Everything is an expression on the text column, computed row by row without shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as in the measures of :func:`measure_repetition`.
_WHITE = r"\x20\x09-\x0D"
#: A mark after a word, a bracket, a quotation or a percent sign (before ``!`` and ``?`` also after a
#: space, as in French), a mark of another script, or a letter of a script that has none.
_SENTENCE_END = (
    r"[\p{L}\p{N}\)\]%\"'”’»](?:[.…]|[ \u00A0\u202F]?[!?])[\"'”’»\)\] \u00A0\u202F]*(\s|$)"
    r"|[。！？।؟։۔።]|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
)
#: Characters that decorate; a dollar or percent sign at a number does not.
_DECORATION = r"[#*&<>=~^_]|\$(?!\d)|(?<!\d)%|!(?=!)|(?<=!)!"
#: A guillemet that closes a quotation is none.
_SEPARATOR = r"[|›•·→]|»(?<!«[^»]{0,200}»)"
#: Stock phrases of web pages in English, French, German and Spanish; a dot stands for an accented letter.
_BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|accept cookies"
    r"|we use cookies|click here|sign (?:in|up)|log ?in to|subscribe to|share (?:this|on)|skip to (?:main )?content|back to top|read more"
    r"|tous droits r.serv.s|politique de confidentialit|accepter les cookies|cliquez ici|lire la suite|retour en haut"
    r"|alle rechte vorbehalten|datenschutzerkl.rung|cookies akzeptieren|hier klicken|weiterlesen|nach oben scrollen"
    r"|todos los derechos reservados|pol.tica de privacidad|aceptar (?:las )?cookies|haga clic aqu|leer m.s|iniciar sesi.n)"
)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_fails(line: Column, max_marks: float = 0.05, boilerplate_chars: int = 200) -> Column:
    """Whether a line that has any word breaks one of the rules.

    Decoration and separators may each be ``max_marks`` of it. A stock phrase marks a line
    of up to ``boilerplate_chars`` characters; a longer one has text of its own.
    """
    size = F.length(line) * max_marks
    return (
        ~line.rlike(_SENTENCE_END)
        | (F.regexp_count(line, F.lit(_DECORATION)) > size)
        | (F.regexp_count(line, F.lit(_SEPARATOR)) > size)
        | ((F.length(line) <= boilerplate_chars) & line.rlike(_BOILERPLATE))
    )


def _repeated_words(windows: Column, width: int) -> Column:
    """Words inside windows that occur twice or more; ``windows`` has a hash for each start."""

    def covered(ordered: Column) -> Column:
        same = lambda e, at: F.coalesce(F.get(ordered, at)["hash"] == e["hash"], F.lit(False))
        repeated = F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1))
        starts = F.array_sort(F.transform(repeated, lambda e: e["at"]))
        added = lambda s: F.transform(s, lambda p, i: F.least(F.lit(width), p - F.coalesce(F.get(s, i - 1), p - width)))
        return _bind(starts, lambda s: F.aggregate(added(s), F.lit(0), lambda a, b: a + b))

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bind(F.array_sort(pairs), covered))


def text_measures(text: Column, window: int = 5) -> Column:
    """Measures of a whole text, as a struct of longs.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in windows found twice or more in the text).
    """

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        each = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
        return F.when(F.size(hashes) >= window, each).otherwise(F.array().cast("array<bigint>"))

    def measures(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _bind(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _bind(hashes, lambda h: _bind(windows(h), lambda w: _repeated_words(w, window))),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    return _bind(F.array_remove(F.split(text, f"[{_WHITE}]+"), ""), measures)


def lines_of(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_WHITE}]"))


def clean_lines(
    docs: DataFrame, max_lost: float = 0.3, min_words: int = 10, max_repeated: float = 0.2, boilerplate_chars: int = 200
) -> DataFrame:
    """Judge every document of ``docs`` (any columns, among them ``text``).

    Returns ``row`` (the input row, so that no names clash) and ``judged`` with ``base``
    (see :func:`text_measures`), ``base_failed`` (under ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows), ``clean_text`` (the lines that pass,
    blank lines dropped, see :func:`line_fails`), ``lost`` (share of the characters in lines that failed) and
    ``kept``. Null, empty and blank texts have no words, so they are rejected. Every
    input row gives one row.
    """
    chars = lambda lines: F.length(F.array_join(lines, ""))

    def after_cleaning(lines: Column) -> Column:
        good = F.filter(lines, lambda x: ~line_fails(x, boilerplate_chars=boilerplate_chars))
        lost = lambda g: F.when(chars(lines) > 0, 1 - chars(g) / chars(lines)).otherwise(0.0)
        return _bind(good, lambda g: F.struct(F.array_join(g, "\n").alias("clean_text"), lost(g).alias("lost")))

    def verdict(x: Column) -> Column:
        base, lines = x["base"], x["lines"]
        failed = (base["n_words"] < min_words) | (100 * base["n_repeat_words"] > round(100 * max_repeated) * base["n_words"])
        kept = ~failed & (lines["lost"] <= max_lost)
        return F.struct(base.alias("base"), failed.alias("base_failed"), lines["clean_text"].alias("clean_text"), lines["lost"].alias("lost"), kept.alias("kept"))

    # One expression with each part bound once: a filter on the result that moves below it stays linear in the text.
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.struct(text_measures(text).alias("base"), _bind(lines_of(text), after_cleaning).alias("lines"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _bind(parts, verdict).alias("judged"))
