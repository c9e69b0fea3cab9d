"""Parse log sequence numbers (LSNs), the byte offsets in the source database's write-ahead log.

Like the JSON readers, these functions take and return SQL expression strings.
"""

from __future__ import annotations

from changelake.functions import json_values as js
from changelake.functions.sql_text import let

# The database's LSN text format: the high 31 and low 32 bits in hex, e.g. 0/16B2D40.
_HEX_PATTERN = r"r'(?U)^\s*([0-7]?[0-9A-Fa-f]{1,7})/([0-9A-Fa-f]{1,8})\s*\z'"
_DECIMAL_PATTERN = r"r'(?U)^\s*([+-]?[0-9]+)\s*\z'"


def from_hex(text: str) -> str:
    """Parse an ``H/L`` hex LSN; null if it is malformed or exceeds 63 bits."""
    high, low = (
        f"bigint(conv(regexp_extract({text}, {_HEX_PATTERN}, {group}), 16, 10))"
        for group in (1, 2)
    )
    return f"(shiftleft({high}, 32) + {low})"


def decode(value: str) -> str:
    """Decode an LSN from a JSON number, hex string or decimal string; 0 if missing, null if malformed."""
    from_string = f"coalesce({from_hex('spelled')}, try_cast(regexp_extract(spelled, {_DECIMAL_PATTERN}) AS bigint))"
    return f"""CASE
        WHEN {js.is_missing(value)} THEN 0L
        WHEN {js.has_type(value, "STRING", "BOOLEAN")} THEN {let("spelled", js.string(value), from_string)}
        ELSE {js.whole(value)} END"""


def form(value: str, decoded: str) -> str:
    """Classify the source format of a ``decoded`` LSN as missing, number, hex, decimal or malformed."""
    return f"""CASE
        WHEN {js.is_missing(value)} THEN 'missing'
        WHEN {decoded} IS NULL THEN 'malformed'
        WHEN NOT {js.has_type(value, "STRING")} THEN 'number'
        ELSE if(contains({js.string(value)}, '/'), 'hex', 'decimal') END"""
