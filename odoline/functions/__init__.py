"""Column expressions shared by the operators; all are built-in Spark functions."""

from odoline.functions.columns import (
    all_not_null,
    ascending_order,
    day_first_date,
    days_between,
    decimal_text_is_valid,
    order_names,
    parse_decimal_text,
    read_counter,
)

__all__ = [
    "all_not_null",
    "ascending_order",
    "day_first_date",
    "days_between",
    "decimal_text_is_valid",
    "order_names",
    "parse_decimal_text",
    "read_counter",
]
