"""Helpers for writing column expressions as Spark SQL text.

Expressions are assembled as SQL text and handed to the JVM in one
``F.expr`` call: the resulting Catalyst expression is the same as one built
call by call through the Column API, but building it costs one round trip
instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column reference in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ref(c: str) -> str:
    """SQL text of a column given by name."""
    return ident(c)


def column(sql: str) -> Column:
    return F.expr(sql)


def digest_sql(columns: Sequence[str], mark: str) -> str:
    """SQL of a 128-bit digest (``a``, ``b``) of a row's values, nulls included; ``mark`` keeps kinds of keys apart."""
    cells = ", ".join(f"{ident(c)}, {ident(c)} IS NULL" for c in columns)
    return f"named_struct('a', xxhash64({lit(mark)}, {cells}), 'b', xxhash64(1, {lit(mark)}, {cells}))"
