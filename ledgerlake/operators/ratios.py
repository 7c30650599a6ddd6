"""Seven financial ratios from aligned profit-and-loss and balance-sheet rows.

Null rules: ``div(a, b)`` is null when either side is null or ``b`` is zero
(negative denominators are allowed); ``add(a, b)`` ignores a null side and is
null only when both are.  Results are unrounded fractions.  Interest coverage
uses profit before tax, and ``current_ratio`` is carried as an always-null
column because the statements hold no current assets or liabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO_COLUMNS = (
    "current_ratio", "debt_to_equity", "return_on_equity", "return_on_capital_employed",
    "net_profit_margin", "operating_profit_margin", "interest_coverage_ratio", "asset_turnover_ratio",
)


def div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def add(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def align_statements(pnl: DataFrame, bs: DataFrame) -> DataFrame:
    """Inner match of profit-and-loss and balance-sheet rows on company and period (null keys never match)."""
    p = pnl.select(
        "company_id", "year", F.col("id").alias("pnl_id"),
        "sales", "operating_profit", "profit_before_tax", "interest", "net_profit",
    )
    b = bs.select(
        "company_id", "year", F.col("id").alias("bs_id"),
        "equity_capital", "reserves", "borrowings", "total_assets",
    )
    return p.join(b, ["company_id", "year"], "inner")


def ratios_of_aligned(aligned: DataFrame) -> DataFrame:
    equity = add(F.col("equity_capital"), F.col("reserves"))
    return aligned.select(
        "company_id",
        "year",
        F.lit(None).cast("double").alias("current_ratio"),
        div(F.col("borrowings"), equity).alias("debt_to_equity"),
        div(F.col("net_profit"), equity).alias("return_on_equity"),
        div(F.col("operating_profit"), add(equity, F.col("borrowings"))).alias("return_on_capital_employed"),
        div(F.col("net_profit"), F.col("sales")).alias("net_profit_margin"),
        div(F.col("operating_profit"), F.col("sales")).alias("operating_profit_margin"),
        div(F.col("profit_before_tax"), F.col("interest")).alias("interest_coverage_ratio"),
        div(F.col("sales"), F.col("total_assets")).alias("asset_turnover_ratio"),
    )


def compute_ratios(pnl: DataFrame, bs: DataFrame) -> DataFrame:
    """Ratios per (company_id, year) present in both statements."""
    return ratios_of_aligned(align_statements(pnl, bs))
