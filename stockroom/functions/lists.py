"""Comma-separated list parameters, as report users type them.

Reports take lists such as ``"R001,R002, ONLINE"``. The list is split on the
driver (it is a parameter, not data) and becomes a literal ``IN`` list, which
Catalyst pushes into the Parquet scan when the column is compared as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ListParam = str | Iterable[str] | None


def split_list(values: ListParam, strip: str = "none") -> tuple[str, ...] | None:
    """Split a list parameter into distinct tokens, in first-seen order.

    Tokens that are blank after trimming are dropped. ``strip`` says what is
    removed from the kept tokens: ``"none"`` (compare exactly), ``"right"``
    (trailing spaces) or ``"both"``. ``None`` stays ``None`` so callers can
    tell "no filter" from "empty list".
    """
    if values is None:
        return None
    tokens = values.split(",") if isinstance(values, str) else list(values)
    out: list[str] = []
    for token in tokens:
        if token is None or token.strip(" ") == "":
            continue
        if strip == "both":
            token = token.strip(" ")
        elif strip == "right":
            token = token.rstrip(" ")
        elif strip != "none":
            raise ValueError(f"unknown strip mode {strip!r}")
        if token not in out:
            out.append(token)
    return tuple(out)


def in_list(col: Column | str, values: ListParam, strip: str = "none") -> Column:
    """True where ``col`` is one of the list's tokens.

    With ``strip="right"`` trailing spaces are ignored on both sides (leading
    spaces still count); with ``"both"`` the stored value is compared after
    trimming both ends too. An empty list matches nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = split_list(values, strip) or ()
    if not tokens:
        return F.lit(False)
    if strip == "right":
        c = F.rtrim(c)
    elif strip == "both":
        c = F.trim(c)
    return c.isin(list(tokens))
