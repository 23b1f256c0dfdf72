"""Column-level helpers shared by the jobs."""

from stockroom.functions.lists import in_list, split_list
from stockroom.functions.text import contains_folded, is_numeric, starts_with_return
from stockroom.functions.ledger import (
    is_other_inflow,
    is_reporting_location,
    is_sale,
    movement_kind,
)
from stockroom.functions.calendar import month_list, month_start

__all__ = [
    "in_list",
    "split_list",
    "contains_folded",
    "is_numeric",
    "starts_with_return",
    "is_other_inflow",
    "is_reporting_location",
    "is_sale",
    "movement_kind",
    "month_list",
    "month_start",
]
