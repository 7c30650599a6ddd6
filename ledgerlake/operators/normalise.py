"""Whole-table normalisation: one projection per table, all native expressions.

The normalised layer is what every later job reads:

* ``id`` and ``company_id`` follow the company-identifier rule (ticker, then
  alias map); integer ids keep their integer type;
* ``year`` is the canonical fiscal period, ``date`` the parsed calendar date;
* statement measures held as text are read with ``num``;
* missing-token text becomes null and NaN doubles become null;
* lineage columns (``source_file``, ``source_row``, ``received_at``) pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions import MISSING, company_key, fiscal_period, missing_to_null, nan_to_null, num, price_date, ticker
from ..tables import SOURCE_COLUMNS, TableSpec


def _field_types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


RAW_PREFIX = "raw__"


def normalise_table(
    df: DataFrame,
    spec: TableSpec,
    aliases: Mapping[str, str] | DataFrame | None = None,
    keep_raw_measures: bool = False,
) -> DataFrame:
    """Normalised, typed rows of one raw table; the row count never changes.

    With ``keep_raw_measures`` the raw text of each statement measure is kept
    beside its number as ``raw__<column>`` (quality rules report the raw text).
    ``aliases`` maps retired tickers to those that replaced them: a mapping for a few
    of them, or a table with the columns ``alias`` and ``company_id`` for any number.
    """
    if isinstance(aliases, DataFrame):
        rows = normalise_table(df, spec, {}, keep_raw_measures)
        return resolve_aliases(rows, [c for c in ("id", "company_id") if spec.types.get(c) == "string" and c in rows.columns], aliases)
    raw_types = _field_types(df)
    out: list[Column] = []
    for name, kind in spec.columns:
        if name not in raw_types:
            continue
        raw = raw_types[name]
        if name == "year":
            out.append(fiscal_period(name, raw).alias(name))
        elif name in ("id", "company_id") and kind == "string":
            out.append(company_key(name, aliases).alias(name))
        elif name == "date" and kind == "date":
            out.append(price_date(name, raw).alias(name))
        elif kind == "double":
            if isinstance(raw, StringType) or name in spec.text_measures:
                out.append(num(name).alias(name))
            else:
                out.append(nan_to_null(name).alias(name))
        elif kind == "bigint":
            if isinstance(raw, NumericType):
                out.append(F.col(name).cast("bigint").alias(name))
            else:
                out.append(num(name).cast("bigint").alias(name))
        else:
            out.append(missing_to_null(name).alias(name))
    out += [F.col(s) for s in SOURCE_COLUMNS if s in raw_types]
    if keep_raw_measures:
        out += [F.col(m).cast("string").alias(f"{RAW_PREFIX}{m}") for m in spec.text_measures if m in raw_types]
    return df.select(*out)


def resolve_aliases(rows: DataFrame, columns: Sequence[str], aliases: DataFrame) -> DataFrame:
    """Replace retired tickers in ``columns`` by one look-up in a table of aliases.

    Case and padding of its cells don't matter.  Of several entries for one alias the
    first company in alphabetical order counts, so no row is multiplied.
    """
    known = aliases.select(ticker("alias").alias("__alias"), ticker("company_id").alias("__ticker"))
    known = known.where((F.col("__alias") != MISSING) & (F.col("__ticker") != MISSING)).groupBy("__alias").agg(F.min("__ticker").alias("__ticker"))
    for name in columns:
        found = rows.join(known, F.col(name) == F.col("__alias"), "left")
        rows = found.withColumn(name, F.coalesce("__ticker", name)).select(*rows.columns)
    return rows


def normalised_id(spec: TableSpec) -> Column:
    """The row id as normalised text (integer ids as their decimal digits)."""
    if spec.id_type == "string":
        return F.col("id")
    return F.coalesce(F.col("id").cast("string"), F.lit(MISSING))
