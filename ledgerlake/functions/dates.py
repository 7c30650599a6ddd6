"""Calendar-date parsing of quote dates, as a native Spark expression.

Price drops carry ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or month-first
``MM/DD/YYYY`` text.  The first format that matches wins; the time of day is
dropped; impossible dates (``2021-02-30``) and anything else become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from .sql import column, lit, ref
from .text import missing_to_null_sql, strip_ws_sql

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_MONTH_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def price_date_sql(x: str) -> str:
    """Date of a text cell, or null."""
    t = strip_ws_sql(missing_to_null_sql(f"CAST({x} AS STRING)"))
    return (
        f"(CASE WHEN {t} RLIKE {lit(_ISO_DATE)} THEN try_to_date({t}, 'yyyy-MM-dd') "
        f"WHEN {t} RLIKE {lit(_ISO_DATETIME)} THEN try_to_date(substr({t}, 1, 10), 'yyyy-MM-dd') "
        f"WHEN {t} RLIKE {lit(_MONTH_FIRST)} THEN try_to_date({t}, 'MM/dd/yyyy') "
        f"ELSE CAST(NULL AS DATE) END)"
    )


def price_date(name: str, data_type=None) -> Column:
    """Date of a quote cell; date and timestamp cells keep their calendar day."""
    if isinstance(data_type, DateType):
        return column(ref(name))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return column(f"to_date({ref(name)})")
    return column(price_date_sql(ref(name)))
