"""Ticker and company-identifier normalisation as native Spark expressions.

A ticker is compared after stripping surrounding Unicode whitespace and
upper-casing; absent values become the sentinel ``MISSING`` so that they stay
visible (and never match a listed company).  A company identifier is the ticker
after one lookup in an alias map, because some vendors still use retired codes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column

from .sql import column, lit, ref
from .text import missing_to_null_sql, strip_ws_sql

MISSING = "MISSING"

# Retired ticker codes and the code that replaced them.
DEFAULT_ALIASES: Mapping[str, str] = {"AGTL": "ATGL"}


def ticker_sql(x: str) -> str:
    """Stripped, upper-cased ticker; ``MISSING`` for null, missing-token or blank cells."""
    v = missing_to_null_sql(f"CAST({x} AS STRING)")
    s = strip_ws_sql(v)
    return f"(CASE WHEN {v} IS NULL OR {s} = '' THEN {lit(MISSING)} ELSE upper({s}) END)"


def resolve_alias_sql(t: str, aliases: Mapping[str, str] | None = None) -> str:
    """One alias lookup; unmapped tickers stay as they are."""
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    if not aliases:
        return t
    cases = " ".join(f"WHEN {t} = {lit(old)} THEN {lit(new)}" for old, new in aliases.items())
    return f"(CASE {cases} ELSE {t} END)"


def company_key_sql(x: str, aliases: Mapping[str, str] | None = None) -> str:
    """Normalised company identifier: ticker rule, then the alias map."""
    return resolve_alias_sql(ticker_sql(x), aliases)


def ticker(name: str) -> Column:
    return column(ticker_sql(ref(name)))


def company_key(name: str, aliases: Mapping[str, str] | None = None) -> Column:
    return column(company_key_sql(ref(name), aliases))
