import datetime as dt

from stockroom.sources.tables import TABLES


def frame(spark, table, rows):
    """A DataFrame with ``table``'s schema; missing columns are NULL."""
    cols = TABLES[table]
    ddl = ", ".join(f"`{c}` {t}" for c, t in cols.items())
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ddl)


def d(s):
    return dt.date.fromisoformat(s)
