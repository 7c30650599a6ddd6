"""Text cell clean-up as native Spark expressions.

Spreadsheet drops mark empty cells with a handful of tokens and pad values with
any kind of Unicode whitespace (tabs, newlines, no-break spaces).  These helpers
turn that into nulls and stripped text without leaving the JVM.  Each helper
has a ``*_sql`` form over SQL text and a Column form over a column name.
"""

from __future__ import annotations

from pyspark.sql import Column

from .sql import column, lit, ref

# Cell texts that mean "no value" when a sheet is read (matched exactly, unstripped).
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "None", "nan", "NaN", "n/a", "null", "<NA>")

# Unicode whitespace plus the ASCII file/group/record/unit separators, which
# Python-style stripping also treats as whitespace.
_WS = r"[\s\x1c-\x1f]"
_MISSING_LIST = ", ".join(lit(t) for t in MISSING_TOKENS)

# Every character Python's str.isspace() accepts: Unicode whitespace plus the
# ASCII separators \x1c-\x1f (none lies above U+3000).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
_WHITESPACE_LITERAL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"


def is_missing_token_sql(x: str) -> str:
    return f"({x} IN ({_MISSING_LIST}))"


def missing_to_null_sql(x: str) -> str:
    """Null for a missing token, otherwise the value unchanged."""
    return f"(CASE WHEN {is_missing_token_sql(x)} THEN NULL ELSE {x} END)"


def strip_ws_sql(x: str) -> str:
    """Remove Unicode whitespace from both ends (plain ``trim`` only removes spaces)."""
    return f"trim(BOTH {_WHITESPACE_LITERAL} FROM {x})"


def collapse_ws_sql(x: str) -> str:
    """Replace each run of Unicode whitespace with one space."""
    return f"regexp_replace({x}, {lit(rf'(?U){_WS}+')}, ' ')"


def missing_to_null(name: str) -> Column:
    return column(missing_to_null_sql(f"CAST({ref(name)} AS STRING)"))


def strip_ws(name: str) -> Column:
    return column(strip_ws_sql(ref(name)))


def collapse_ws(name: str) -> Column:
    return column(collapse_ws_sql(ref(name)))


def normalise_header(name: str) -> str:
    """Column-header rule for sheets: strip, lower-case, each space becomes ``_``."""
    return name.strip().lower().replace(" ", "_")
