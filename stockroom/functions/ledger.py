"""Stock-ledger rules: which locations count and what each movement code means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locations that count towards reported stock besides the retail stores.
EXTRA_REPORTING_LOCATIONS = ("ONLINE", "WH31", "WH11")

# (entry_type, document_type) movement codes and their names, in code order.
MOVEMENT_KINDS = (
    (0, 5, "purchase"),
    (1, 1, "shipment"),
    (1, 0, "till_sale"),
    (1, 3, "sales_return"),
    (1, 7, "other_sale"),
    (4, 9, "transfer"),
    (9, 14, "assembly"),
    (2, 0, "positive_adjustment"),
    (3, 0, "negative_adjustment"),
)


def is_reporting_location(location: Column | str = "location_code") -> Column:
    """Retail stores (``R…`` but not consignment ``R…L``) plus online and two warehouses.

    NULL for NULL locations, which a filter drops; left bare so that the test
    reaches the Parquet scan. Comparison is exact and case-sensitive.
    """
    c = F.col(location) if isinstance(location, str) else location
    retail = c.startswith("R")
    return (retail | c.isin(list(EXTRA_REPORTING_LOCATIONS))) & ~(retail & c.endswith("L"))


def is_shop(location: str = "location_code") -> Column:
    """Retail stores and the online shop, without consignment stores and warehouses."""
    c = F.col(location)
    return (c.startswith("R") & ~c.endswith("L")) | (c == "ONLINE")


def is_sale(entry_type: str = "entry_type", document_type: str = "document_type") -> Column:
    """Sales outflow: entry type 1 with a shipment (1) or blank (0) document."""
    return (F.col(entry_type) == 1) & F.col(document_type).isin(1, 0)


def is_other_inflow(entry_type: str = "entry_type", document_type: str = "document_type") -> Column:
    """Non-purchase inflow: sales returns (1, 3), assembly output (9, 14), positive adjustments (2)."""
    e, d = F.col(entry_type), F.col(document_type)
    return ((d == 3) & (e == 1)) | ((d == 14) & (e == 9)) | (e == 2)


def movement_kind(entry_type: str = "entry_type", document_type: str = "document_type") -> Column:
    """Name of the movement, ``other`` for codes outside ``MOVEMENT_KINDS``."""
    e, d = F.col(entry_type), F.col(document_type)
    expr = None
    for et, dt, name in MOVEMENT_KINDS:
        cond = (e == et) & (d == dt)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("other")
