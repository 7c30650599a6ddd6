"""Numeric reading and printing of cells, as native Spark expressions.

``num`` is the one numeric reading used by every job: a measure cell holds text
such as ``1234``, `` 1.5e3 ``, ``1,234``, ``-`` or ``#REF!``; only the first two
are numbers.  ``try_cast`` alone is too lenient (it accepts ``1d`` and hex), so
a pattern guards it.

``show_number`` prints a double the way quality messages need it: whole numbers
without a decimal point or exponent, other values as the shortest decimal that
reads back to the same double, never in exponent form, and null as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column

from .sql import column, lit, ref
from .text import is_missing_token_sql, strip_ws_sql

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?(inf|infinity)$"
_JAVA_EXPONENT = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def nan_to_null_sql(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def num_sql(x: str) -> str:
    """Double value of a text cell, or null when the cell is not a number.

    Plain CASE branches (no lambda) keep the expression inside whole-stage
    code generation; the stripped text is a common subexpression computed once.
    """
    t = strip_ws_sql(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {is_missing_token_sql(x)} THEN CAST(NULL AS DOUBLE) "
        f"WHEN {t} RLIKE {lit(_DECIMAL)} THEN try_cast({t} AS DOUBLE) "
        f"WHEN lower({t}) RLIKE {lit(_INFINITY)} THEN "
        f"CASE WHEN startswith({t}, '-') THEN double('-inf') ELSE double('inf') END "
        f"ELSE CAST(NULL AS DOUBLE) END)"
    )


def is_numeric_sql(x: str) -> str:
    """True when the cell is present, not a missing token, and reads as a number."""
    return f"({x} IS NOT NULL AND NOT {is_missing_token_sql(x)} AND {num_sql(x)} IS NOT NULL)"


def _plain_decimal_sql(s: str) -> str:
    """Expand Java's exponent notation (``1.5E-7``) in text ``s`` into plain decimal digits."""
    p = lit(_JAVA_EXPONENT)
    return (
        f"transform(array(named_struct("
        f"'sign', regexp_extract({s}, {p}, 1), "
        f"'digits', concat(regexp_extract({s}, {p}, 2), regexp_replace(regexp_extract({s}, {p}, 3), '0+$', '')), "
        f"'point', try_cast(regexp_extract({s}, {p}, 4) AS INT) + 1)), e -> CASE "
        f"WHEN NOT contains({s}, 'E') THEN {s} "
        f"WHEN e.point <= 0 THEN concat(e.sign, '0.', repeat('0', -e.point), e.digits) "
        f"ELSE concat(e.sign, substr(rpad(e.digits, greatest(e.point, length(e.digits)), '0'), 1, e.point), "
        f"CASE WHEN length(e.digits) > e.point THEN concat('.', substr(e.digits, e.point + 1)) ELSE '' END) "
        f"END)[0]"
    )


def show_number_sql(x: str) -> str:
    """Message text for a double: ``1000``, ``0.25``, ``0.0000015``, ``inf``, ``None``."""
    return (
        f"transform(array(CAST({x} AS DOUBLE)), v -> CASE "
        f"WHEN v IS NULL THEN 'None' "
        f"WHEN isnan(v) THEN 'nan' "
        f"WHEN v = double('inf') THEN 'inf' "
        f"WHEN v = double('-inf') THEN '-inf' "
        f"WHEN round(v, 0) = v AND try_cast(v AS DECIMAL(38,0)) IS NOT NULL "
        f"THEN CAST(try_cast(v AS DECIMAL(38,0)) AS STRING) "
        f"ELSE {_plain_decimal_sql('CAST(v AS STRING)')} END)[0]"
    )


def show_2dp_sql(x: str) -> str:
    """Exactly two decimals, rounded half-even from the exact binary value."""
    return (
        f"transform(array(CAST({x} AS DOUBLE)), v -> CASE "
        f"WHEN v IS NULL THEN 'None' WHEN isnan(v) THEN 'nan' "
        f"WHEN v = double('inf') THEN 'inf' WHEN v = double('-inf') THEN '-inf' "
        f"ELSE format_number(v, '0.00') END)[0]"
    )


def num(name: str) -> Column:
    return column(num_sql(f"CAST({ref(name)} AS STRING)"))


def is_numeric_cell(name: str) -> Column:
    return column(is_numeric_sql(f"CAST({ref(name)} AS STRING)"))


def nan_to_null(name: str) -> Column:
    return column(nan_to_null_sql(f"CAST({ref(name)} AS DOUBLE)"))


def show_number(name: str) -> Column:
    return column(show_number_sql(ref(name)))


def show_2dp(name: str) -> Column:
    return column(show_2dp_sql(ref(name)))
