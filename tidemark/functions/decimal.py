"""Decoding of connector decimals.

Change-capture connectors without a decimal handling mode send DECIMAL
columns as the base64 text of the unscaled value's big-endian two's
complement bytes; the scale comes from the column definition.  ``AeU=`` is
the bytes ``01 e5`` = 485, which at scale 2 is 4.85.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_connector_decimal(text: Column, scale: int, precision: int = 38) -> Column:
    """Decode base64 two's-complement text to ``DECIMAL(precision, scale)``.

    Text that is not base64 or decodes to more than 15 bytes gives NULL, as
    does NULL or empty text.  The bytes become a hexadecimal string, ``conv`` turns each half of
    it into an unsigned integer, and a set top bit subtracts 256^n.
    """
    b64 = F.regexp_replace(text, r"\s", "")
    valid = b64.rlike(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$") & (F.length(b64) > 0)
    decoded = F.unbase64(F.when(valid, b64))
    raw = F.when(F.length(decoded).between(1, 15), decoded)
    nbytes = F.length(raw)
    hexed = F.hex(raw)
    part = lambda text: F.coalesce(F.conv(F.when(text != "", text), 16, 10).cast("decimal(20,0)"), F.lit(Decimal(0)))
    high = F.when(nbytes > 8, part(F.substring(hexed, F.lit(1), F.length(hexed) - 16))).otherwise(F.lit(Decimal(0)))
    unsigned = (high.cast("decimal(17,0)") * F.lit(Decimal(2**64)) + part(F.right(hexed, F.lit(16)))).cast("decimal(38,0)")
    negative = F.conv(F.substring(hexed, 1, 1), 16, 10).cast("int") >= 8
    modulus = F.get(F.array(*[F.lit(Decimal(256**n)).cast("decimal(38,0)") for n in range(16)]), nbytes)
    unscaled = F.when(negative, unsigned - modulus).otherwise(unsigned)
    value = (unscaled.cast("decimal(37,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal({precision},{scale})")
    return F.when(raw.isNotNull(), value)
