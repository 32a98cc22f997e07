"""Column functions: money and date formatting, date parsing, name keys."""

from stocktake.functions.money import format_dollars, money_text
from stocktake.functions.dates import (
    MONTH_NAMES, choose, compact_to_date, month_label, month_name,
    month_start, parse_month_label,
)
from stocktake.functions.names import NAME_COLLATION, name_key

__all__ = [
    "format_dollars", "money_text", "MONTH_NAMES", "choose",
    "compact_to_date", "month_label", "month_name", "month_start",
    "parse_month_label", "NAME_COLLATION", "name_key",
]
