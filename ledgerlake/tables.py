"""Declarative description of the twelve company-financials datasets.

Every job is driven by these descriptions: the declared columns and their
stored types, the primary key, the business key used for de-duplication, the
columns that must not be null when stored, and which cells are free-text
measures that have to be read as numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SOURCE_COLUMNS = ("source_file", "source_row", "received_at")
"""Lineage columns of a drop: sheet path, 1-based sheet row and arrival time."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    business_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    text_measures: tuple[str, ...] = ()
    core: bool = True

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def id_type(self) -> str:
        return self.types["id"]

    @property
    def has_company(self) -> bool:
        return "company_id" in self.types

    @property
    def has_year(self) -> bool:
        return "year" in self.types

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, _spark_type(t), True) for c, t in self.columns])


def _spark_type(name: str) -> DataType:
    return {
        "string": StringType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "boolean": BooleanType(),
    }[name]


def _cols(kind: str, *names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, kind) for n in names)


PNL_MEASURES = (
    "sales", "expenses", "operating_profit", "opm_percentage", "other_income", "interest",
    "depreciation", "profit_before_tax", "tax_percentage", "net_profit", "eps", "dividend_payout",
)
BS_MEASURES = (
    "equity_capital", "reserves", "borrowings", "other_liabilities", "total_liabilities",
    "fixed_assets", "cwip", "investments", "other_asset", "total_assets",
)
CF_MEASURES = ("operating_activity", "investing_activity", "financing_activity", "net_cash_flow")
RATIO_MEASURES = (
    "net_profit_margin_pct", "operating_profit_margin_pct", "return_on_equity_pct", "debt_to_equity",
    "interest_coverage", "asset_turnover", "free_cash_flow_cr", "capex_cr", "earnings_per_share",
    "book_value_per_share", "dividend_payout_ratio_pct", "total_debt_cr", "cash_from_operations_cr",
)
COMPANY_YEAR = ("company_id", "year")

COMPANIES = TableSpec(
    "companies",
    _cols("string", "id", "company_logo", "company_name", "chart_link", "about_company", "website",
          "nse_profile", "bse_profile")
    + _cols("double", "face_value", "book_value", "roce_percentage", "roe_percentage"),
    required=("company_name",),
)
PROFITANDLOSS = TableSpec(
    "profitandloss",
    _cols("string", "id", "company_id", "year") + _cols("double", *PNL_MEASURES),
    business_key=COMPANY_YEAR,
    required=COMPANY_YEAR,
    text_measures=PNL_MEASURES,
)
BALANCESHEET = TableSpec(
    "balancesheet",
    _cols("string", "id", "company_id", "year") + _cols("double", *BS_MEASURES),
    business_key=COMPANY_YEAR,
    required=COMPANY_YEAR,
    text_measures=BS_MEASURES,
)
CASHFLOW = TableSpec(
    "cashflow",
    _cols("string", "id", "company_id", "year") + _cols("double", *CF_MEASURES),
    business_key=COMPANY_YEAR,
    required=COMPANY_YEAR,
    text_measures=CF_MEASURES,
)
ANALYSIS = TableSpec(
    "analysis",
    _cols("string", "id", "company_id")
    + _cols("double", "compounded_sales_growth", "compounded_profit_growth", "stock_price_cagr", "roe"),
    required=("company_id",),
)
ANNUAL_REPORTS = TableSpec(
    "annual_reports",
    _cols("string", "id", "company_id", "year", "annual_report"),
    required=COMPANY_YEAR,
)
PROSANDCONS = TableSpec(
    "prosandcons",
    _cols("string", "id", "company_id", "pros", "cons"),
    required=("company_id",),
)
SECTORS = TableSpec(
    "sectors",
    (("id", "bigint"),)
    + _cols("string", "company_id", "broad_sector", "sub_sector")
    + (("index_weight_pct", "double"), ("market_cap_category", "string")),
    business_key=("company_id",),
    required=("company_id", "broad_sector"),
    core=False,
)
STOCK_PRICES = TableSpec(
    "stock_prices",
    (("id", "bigint"), ("company_id", "string"), ("date", "date"))
    + _cols("double", "open_price", "high_price", "low_price", "close_price")
    + (("volume", "bigint"), ("adjusted_close", "double")),
    business_key=("company_id", "date"),
    required=("company_id", "date"),
    core=False,
)
MARKET_CAP = TableSpec(
    "market_cap",
    (("id", "bigint"), ("company_id", "string"), ("year", "string"))
    + _cols("double", "market_cap_crore", "enterprise_value_crore", "pe_ratio", "pb_ratio", "ev_ebitda",
            "dividend_yield_pct"),
    business_key=COMPANY_YEAR,
    required=COMPANY_YEAR,
    core=False,
)
FINANCIAL_RATIOS = TableSpec(
    "financial_ratios",
    (("id", "bigint"), ("company_id", "string"), ("year", "string")) + _cols("double", *RATIO_MEASURES),
    business_key=COMPANY_YEAR,
    required=COMPANY_YEAR,
    core=False,
)
PEER_GROUPS = TableSpec(
    "peer_groups",
    (("id", "bigint"), ("peer_group_name", "string"), ("company_id", "string"), ("is_benchmark", "bigint")),
    business_key=("peer_group_name", "company_id"),
    required=("peer_group_name", "company_id", "is_benchmark"),
    core=False,
)

ALL_TABLES: tuple[TableSpec, ...] = (
    COMPANIES, PROFITANDLOSS, BALANCESHEET, CASHFLOW, ANALYSIS, ANNUAL_REPORTS, PROSANDCONS,
    SECTORS, STOCK_PRICES, MARKET_CAP, FINANCIAL_RATIOS, PEER_GROUPS,
)
SPECS: dict[str, TableSpec] = {t.name: t for t in ALL_TABLES}
CHILD_TABLES: tuple[TableSpec, ...] = tuple(t for t in ALL_TABLES if t.has_company)
KEYED_TABLES: tuple[TableSpec, ...] = tuple(t for t in ALL_TABLES if t.business_key)
YEAR_TABLES: tuple[TableSpec, ...] = tuple(t for t in ALL_TABLES if t.has_year)
STATEMENTS: tuple[TableSpec, ...] = (PROFITANDLOSS, BALANCESHEET, CASHFLOW)
