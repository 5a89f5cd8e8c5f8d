"""Column expressions shared by the operators.  All are Spark built-ins."""

from tidemark.functions.decimal import decode_connector_decimal
from tidemark.functions.json import (
    image_map,
    raw_member_text,
    safe_identifier,
)

__all__ = [
    "decode_connector_decimal",
    "image_map",
    "raw_member_text",
    "safe_identifier",
]
