"""Column expressions shared by the operators; all are built-in Spark expressions."""

from storeline.functions.parsing import (
    drop_name, drop_number, parse_date_text, parse_flag, parse_id, parse_int,
    parse_price,
)
from storeline.functions.pricing import DEFAULT_OFFER_FACTORS, line_amount, offer_code, paid_price

__all__ = [
    "drop_name", "drop_number", "parse_date_text", "parse_flag", "parse_id",
    "parse_int", "parse_price", "DEFAULT_OFFER_FACTORS", "line_amount",
    "offer_code", "paid_price",
]
