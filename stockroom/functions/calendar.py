"""Report months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Month = tuple[int, int]


def month_list(first: Month, last: Month) -> list[Month]:
    """Every (year, month) from ``first`` to ``last`` inclusive."""
    (y, m), out = first, []
    if (y, m) > tuple(last):
        raise ValueError(f"empty month range {first}..{last}")
    while (y, m) <= tuple(last):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_start(month: Month) -> dt.date:
    return dt.date(month[0], month[1], 1)


def next_month_start(month: Month) -> dt.date:
    y, m = month
    return dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)


def shift_months(first_day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` after (or before) that of ``first_day``."""
    year, month = divmod(first_day.year * 12 + first_day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def months_array(months: Sequence[Month]) -> Column:
    """The months as an array of ``year``, ``month`` and ``start`` (the first day)."""
    listed = [(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month"), F.lit(month_start((y, m))).alias("start")) for y, m in months]
    return F.array(*[F.struct(*m) for m in listed])
