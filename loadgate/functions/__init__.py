"""Column expressions: field splitting, value parsing and text helpers."""

from loadgate.functions.fields import drop_cr, header_names, header_text, split_fields
from loadgate.functions.values import is_blank, is_unparseable, parse_date_text, parse_value

__all__ = [
     "drop_cr",
    "header_names", "header_text", "is_blank", "is_unparseable",
    "parse_date_text", "parse_value", "split_fields",
]
