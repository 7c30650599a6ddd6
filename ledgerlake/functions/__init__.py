"""Column expressions shared by every job: cell clean-up, numbers, tickers, periods, dates."""

from .dates import price_date, price_date_sql
from .numbers import is_numeric_cell, is_numeric_sql, nan_to_null, num, num_sql, show_2dp, show_2dp_sql, show_number, show_number_sql
from .sql import digest_sql, ident, lit
from .text import MISSING_TOKENS, collapse_ws, is_missing_token_sql, missing_to_null, missing_to_null_sql, normalise_header, strip_ws, strip_ws_sql
from .tickers import DEFAULT_ALIASES, MISSING, company_key, company_key_sql, ticker, ticker_sql

__all__ = [
    "DEFAULT_ALIASES",
    "MISSING",
    "MISSING_TOKENS",
    "collapse_ws",
    "company_key",
    "company_key_sql",
    "digest_sql",
    "ident",
    "is_missing_token_sql",
    "is_numeric_cell",
    "is_numeric_sql",
    "lit",
    "missing_to_null",
    "missing_to_null_sql",
    "nan_to_null",
    "normalise_header",
    "num",
    "num_sql",
    "price_date",
    "price_date_sql",
    "show_2dp",
    "show_2dp_sql",
    "show_number",
    "show_number_sql",
    "strip_ws",
    "strip_ws_sql",
    "ticker",
    "ticker_sql",
]
