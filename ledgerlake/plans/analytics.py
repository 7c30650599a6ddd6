"""Analytical queries over loaded company financials.

Each function takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame.  Rankings name their tie-breaks explicitly so results
are deterministic; "top k" reports use ``orderBy(...).limit(k)``, which Spark
plans as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import TTM
from ..operators.clusters import settled_clusters, standardised
from ..operators.latest import latest_rows
from ..operators.ratios import align_statements, compute_ratios as ratios_from_statements
from ..storage import new_run_folder
from .duckdb_sql import latest as _latest, loaded_ctes as _ctes
from .tables import SourceTables


def _tables(spark: SparkSession, root: str, aliases: Mapping[str, str] | None = None) -> SourceTables:
    return SourceTables(spark, root, aliases)


def _names(t: SourceTables) -> DataFrame:
    """Companies as listed: normalised id and name as given."""
    return t.normalised("companies").select(F.col("id").alias("company_id"), "company_name")


def _ranked(df: DataFrame, order, k: int, columns: Sequence[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``position``."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *columns)


# --------------------------------------------------------------------------- counts and coverage


def company_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of listed companies (every companies row)."""
    return _tables(spark, root).raw("companies").agg(F.count(F.lit(1)).alias("total_companies"))


def latest_pnl_period(spark: SparkSession, root: str) -> DataFrame:
    """Each company's greatest loaded profit-and-loss period, TTM included; null when it has none."""
    t = _tables(spark, root)
    latest = t.loaded("profitandloss").groupBy("company_id").agg(F.max("year").alias("latest_pnl_year"))
    return (
        _names(t)
        .join(latest, "company_id", "left")
        .select("company_id", "company_name", "latest_pnl_year")
        .orderBy(F.desc_nulls_last("latest_pnl_year"), F.asc_nulls_first("company_name"))
    )


def thin_pnl_coverage(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Companies with fewer than ``threshold`` distinct loaded periods, including those with none."""
    t = _tables(spark, root)
    years = t.loaded("profitandloss").groupBy("company_id").agg(F.count_distinct("year").alias("n"))
    return (
        _names(t)
        .join(years, "company_id", "left")
        .select("company_id", "company_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pnl_years"))
        .where(F.col("pnl_years") < threshold)
        .orderBy("pnl_years", F.asc_nulls_first("company_name"))
    )


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per company: distinct loaded periods per statement table and distinct trading days with prices."""
    t = _tables(spark, root)
    out = t.normalised("companies").select(F.col("id").alias("company_id"))
    for table, column in (
        ("profitandloss", "pnl_periods"),
        ("balancesheet", "bs_periods"),
        ("cashflow", "cf_periods"),
        ("financial_ratios", "ratio_periods"),
    ):
        counts = t.loaded(table).groupBy("company_id").agg(F.count_distinct("year").alias(column))
        out = out.join(counts, "company_id", "left")
    days = t.loaded("stock_prices").groupBy("company_id").agg(F.count_distinct("date").alias("price_days"))
    out = out.join(days, "company_id", "left")
    counts = ("pnl_periods", "bs_periods", "cf_periods", "ratio_periods", "price_days")
    return out.select("company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def sector_company_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded sector rows per (broad sector, market-cap category) as given; null category is a value."""
    return (
        _tables(spark, root)
        .loaded("sectors")
        .groupBy("broad_sector", "market_cap_category")
        .agg(F.count(F.lit(1)).alias("companies"))
    )


# --------------------------------------------------------------------------- latest-period reports


def latest_period_rows(spark: SparkSession, root: str, pnl_excluded: Sequence[str] = (TTM,)) -> DataFrame:
    """Each company's latest loaded P&L row (TTM excluded) and latest supplied ratio row."""
    t = _tables(spark, root)
    pnl = latest_rows(t.loaded("profitandloss"), pnl_excluded).select(
        F.lit("profitandloss").alias("table_name"), "company_id", "year", F.col("id").cast("string").alias("id")
    )
    ratios = latest_rows(t.loaded("financial_ratios")).select(
        F.lit("financial_ratios").alias("table_name"), "company_id", "year", F.col("id").cast("string").alias("id")
    )
    return pnl.unionByName(ratios)


def top_net_profit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` companies by net profit in their latest non-TTM period."""
    t = _tables(spark, root)
    latest = latest_rows(t.loaded("profitandloss"), (TTM,)).join(_names(t), "company_id")
    order = [F.desc_nulls_last("net_profit"), F.asc("company_id"), F.asc_nulls_last("company_name")]
    return _ranked(latest, order, k, ["company_id", "company_name", "year", "net_profit"])


def top_operating_margin(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` companies by operating margin in their latest non-TTM period (null latest margin drops out)."""
    t = _tables(spark, root)
    latest = (
        latest_rows(t.loaded("profitandloss"), (TTM,))
        .where(F.col("opm_percentage").isNotNull())
        .join(_names(t), "company_id")
    )
    order = [F.desc("opm_percentage"), F.asc("company_id"), F.asc_nulls_last("company_name")]
    return _ranked(latest, order, k, ["company_id", "company_name", "year", "opm_percentage"])


def loss_makers(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose latest non-TTM net profit is negative, worst first."""
    t = _tables(spark, root)
    return (
        latest_rows(t.loaded("profitandloss"), (TTM,))
        .where(F.col("net_profit") < 0)
        .join(_names(t), "company_id")
        .select("company_id", "company_name", "year", "net_profit")
        .orderBy("net_profit", "company_id")
    )


def latest_ratio_board(spark: SparkSession, root: str) -> DataFrame:
    """Latest supplied ratios per company (nothing excluded), by return on equity descending."""
    t = _tables(spark, root)
    return (
        latest_rows(t.loaded("financial_ratios"))
        .join(_names(t), "company_id")
        .select(
            "company_id", "company_name", "year", "net_profit_margin_pct", "return_on_equity_pct",
            "debt_to_equity", "asset_turnover",
        )
        .orderBy(F.desc_nulls_last("return_on_equity_pct"), "company_id")
    )


def company_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Companies grouped by their latest ratios, to find comparable ones beyond the given peer groups."""
    board = latest_ratio_board(spark, root)
    ratios = [name for name, kind in board.dtypes if kind == "double"]
    points = standardised(board.select("company_id", *ratios), ratios)
    found = settled_clusters(points, ratios, k, new_run_folder(spark, "company_clusters"))
    return found.select("company_id", "cluster", "distance")


def high_leverage_periods(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    """Every loaded ratio period with debt to equity above ``threshold``, highest first."""
    t = _tables(spark, root)
    return (
        t.loaded("financial_ratios")
        .where(F.col("debt_to_equity") > threshold)
        .join(_names(t), "company_id")
        .select("company_id", "company_name", "year", "debt_to_equity")
        .orderBy(F.desc("debt_to_equity"), "company_id", "year")
    )


def positive_free_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose latest supplied free cash flow is positive, highest first (no fallback)."""
    t = _tables(spark, root)
    return (
        latest_rows(t.loaded("financial_ratios"))
        .where(F.col("free_cash_flow_cr") > 0)
        .join(_names(t), "company_id")
        .select("company_id", "company_name", "year", "free_cash_flow_cr", "cash_from_operations_cr")
        .orderBy(F.desc("free_cash_flow_cr"), "company_id")
    )


def market_cap_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` companies by market capitalisation in their latest non-TTM period."""
    t = _tables(spark, root)
    latest = latest_rows(t.loaded("market_cap"), (TTM,)).join(_names(t), "company_id")
    order = [F.desc_nulls_last("market_cap_crore"), F.asc("company_id"), F.asc_nulls_last("company_name")]
    return _ranked(latest, order, k, ["company_id", "company_name", "year", "market_cap_crore"])


def latest_statement_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of each company's latest non-TTM period from all three statements."""
    t = _tables(spark, root)
    pnl = latest_rows(t.loaded("profitandloss"), (TTM,)).select("company_id", "year", "sales", "net_profit")
    bs = t.loaded("balancesheet").select("company_id", "year", "total_assets", "borrowings")
    cf = t.loaded("cashflow").select("company_id", "year", "net_cash_flow")
    return (
        pnl.join(bs, ["company_id", "year"], "left")
        .join(cf, ["company_id", "year"], "left")
        .select("company_id", "year", "sales", "net_profit", "total_assets", "borrowings", "net_cash_flow")
    )


def peer_group_roe_rank(spark: SparkSession, root: str) -> DataFrame:
    """Members of each peer group ranked by return on equity of their latest supplied ratio row.

    The rank window is partitioned by peer group; a group holds at most one row
    per listed company, so its size is bounded by the company dimension.
    """
    t = _tables(spark, root)
    roe = (
        latest_rows(t.loaded("financial_ratios"))
        .where(F.col("return_on_equity_pct").isNotNull())
        .select("company_id", "return_on_equity_pct")
    )
    members = t.loaded("peer_groups").select("peer_group_name", "company_id", "is_benchmark").join(roe, "company_id")
    group = Window.partitionBy("peer_group_name")
    return members.select(
        "peer_group_name",
        "company_id",
        "is_benchmark",
        "return_on_equity_pct",
        F.rank().over(group.orderBy(F.desc("return_on_equity_pct"))).cast("int").alias("roe_rank"),
        F.count(F.lit(1)).over(group).alias("group_size"),
    )


def sector_roe_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of latest return on equity per broad sector.

    ``percentile_approx`` merges mergeable sketches map-side, so a large sector
    is summarised without sorting its values in one task.
    """
    t = _tables(spark, root)
    roe = (
        latest_rows(t.loaded("financial_ratios"))
        .where(F.col("return_on_equity_pct").isNotNull())
        .select("company_id", "return_on_equity_pct")
    )
    members = t.loaded("sectors").select("company_id", "broad_sector").join(roe, "company_id")
    v = F.col("return_on_equity_pct")
    return members.groupBy("broad_sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.percentile_approx(v, 0.5, accuracy).alias("median_roe"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90_roe"),
    )


# --------------------------------------------------------------------------- statements and ratios


def statement_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of loaded P&L and balance-sheet rows with the same company and period."""
    t = _tables(spark, root)
    return align_statements(t.loaded("profitandloss"), t.loaded("balancesheet")).select(
        "company_id", "year", "pnl_id", "bs_id"
    )


def unmatched_statement_periods(spark: SparkSession, root: str) -> DataFrame:
    """(company, period) keys present in exactly one of loaded P&L and balance sheet."""
    t = _tables(spark, root)
    keys = t.loaded("profitandloss").select("company_id", "year", F.lit("profitandloss").alias("present_in"))
    keys = keys.unionByName(
        t.loaded("balancesheet").select("company_id", "year", F.lit("balancesheet").alias("present_in"))
    )
    return (
        keys.groupBy("company_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.min("present_in").alias("present_in"))
        .where(F.col("n") == 1)
        .select("company_id", "year", "present_in")
    )


def compute_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Seven ratios per (company, period) found in both loaded statements."""
    t = _tables(spark, root)
    return ratios_from_statements(t.loaded("profitandloss"), t.loaded("balancesheet"))


def ratio_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Computed ratios (as percentages where the vendor uses them) beside the supplied ones."""
    t = _tables(spark, root)
    computed = ratios_from_statements(t.loaded("profitandloss"), t.loaded("balancesheet"))
    supplied = t.loaded("financial_ratios").select(
        "company_id", "year", "net_profit_margin_pct", "return_on_equity_pct", "debt_to_equity"
    )
    return computed.join(supplied, ["company_id", "year"]).select(
        "company_id",
        "year",
        (computed["net_profit_margin"] * 100).alias("computed_net_profit_margin_pct"),
        F.col("net_profit_margin_pct").alias("supplied_net_profit_margin_pct"),
        (computed["return_on_equity"] * 100).alias("computed_return_on_equity_pct"),
        F.col("return_on_equity_pct").alias("supplied_return_on_equity_pct"),
        computed["debt_to_equity"].alias("computed_debt_to_equity"),
        supplied["debt_to_equity"].alias("supplied_debt_to_equity"),
    )


def normalise_profitandloss(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised profit-and-loss rows, one per raw row."""
    return _tables(spark, root).normalised("profitandloss")


# --------------------------------------------------------------------------- DuckDB restatement
# Independent restatements of what some queries return, run by the tests over
# the raw tables registered as DuckDB views under their own names.


COMPANY_COUNT_SQL = "SELECT count(*) AS total_companies FROM companies"

LATEST_PNL_PERIOD_SQL = _ctes("profitandloss") + """
SELECT c.id AS company_id, c.company_name,
       (SELECT max(p.year) FROM l_profitandloss p WHERE p.company_id = c.id) AS latest_pnl_year
FROM n_companies c
"""

THIN_PNL_COVERAGE_SQL = _ctes("profitandloss") + """
SELECT company_id, company_name, pnl_years FROM (
  SELECT c.id AS company_id, c.company_name, count(DISTINCT p.year) AS pnl_years
  FROM n_companies c LEFT JOIN l_profitandloss p ON p.company_id = c.id
  GROUP BY c.id, c.company_name) WHERE pnl_years < 5
"""

TOP_NET_PROFIT_SQL = _ctes("profitandloss") + f"""
SELECT row_number() OVER (ORDER BY net_profit DESC NULLS LAST, company_id, company_name) AS position,
       company_id, company_name, year, net_profit
FROM (SELECT l.company_id, c.company_name, l.year, l.net_profit
      FROM {_latest("profitandloss", True)} l JOIN n_companies c ON c.id = l.company_id)
ORDER BY position LIMIT 10
"""

TOP_OPERATING_MARGIN_SQL = _ctes("profitandloss") + f"""
SELECT row_number() OVER (ORDER BY opm_percentage DESC, company_id, company_name) AS position,
       company_id, company_name, year, opm_percentage
FROM (SELECT l.company_id, c.company_name, l.year, l.opm_percentage
      FROM {_latest("profitandloss", True)} l JOIN n_companies c ON c.id = l.company_id
      WHERE l.opm_percentage IS NOT NULL)
ORDER BY position LIMIT 10
"""

LOSS_MAKERS_SQL = _ctes("profitandloss") + f"""
SELECT l.company_id, c.company_name, l.year, l.net_profit
FROM {_latest("profitandloss", True)} l JOIN n_companies c ON c.id = l.company_id
WHERE l.net_profit < 0
"""

LATEST_RATIO_BOARD_SQL = _ctes("financial_ratios") + f"""
SELECT l.company_id, c.company_name, l.year, l.net_profit_margin_pct, l.return_on_equity_pct,
       l.debt_to_equity, l.asset_turnover
FROM {_latest("financial_ratios", False)} l JOIN n_companies c ON c.id = l.company_id
"""

HIGH_LEVERAGE_PERIODS_SQL = _ctes("financial_ratios") + """
SELECT l.company_id, c.company_name, l.year, l.debt_to_equity
FROM l_financial_ratios l JOIN n_companies c ON c.id = l.company_id
WHERE l.debt_to_equity > 2
"""

POSITIVE_FREE_CASH_FLOW_SQL = _ctes("financial_ratios") + f"""
SELECT l.company_id, c.company_name, l.year, l.free_cash_flow_cr, l.cash_from_operations_cr
FROM {_latest("financial_ratios", False)} l JOIN n_companies c ON c.id = l.company_id
WHERE l.free_cash_flow_cr > 0
"""

MARKET_CAP_LEADERS_SQL = _ctes("market_cap") + f"""
SELECT row_number() OVER (ORDER BY market_cap_crore DESC NULLS LAST, company_id, company_name) AS position,
       company_id, company_name, year, market_cap_crore
FROM (SELECT l.company_id, c.company_name, l.year, l.market_cap_crore
      FROM {_latest("market_cap", True)} l JOIN n_companies c ON c.id = l.company_id)
ORDER BY position LIMIT 10
"""

STATEMENT_ALIGNMENT_SQL = _ctes("profitandloss", "balancesheet") + """
SELECT p.company_id, p.year, p.id AS pnl_id, b.id AS bs_id
FROM l_profitandloss p JOIN l_balancesheet b ON p.company_id = b.company_id AND p.year = b.year
"""

UNMATCHED_STATEMENT_PERIODS_SQL = _ctes("profitandloss", "balancesheet") + """
SELECT company_id, year, 'profitandloss' AS present_in FROM l_profitandloss p
WHERE NOT EXISTS (SELECT 1 FROM l_balancesheet b WHERE b.company_id = p.company_id AND b.year = p.year)
UNION ALL
SELECT company_id, year, 'balancesheet' FROM l_balancesheet b
WHERE NOT EXISTS (SELECT 1 FROM l_profitandloss p WHERE b.company_id = p.company_id AND b.year = p.year)
"""

COMPUTE_RATIOS_SQL = _ctes("profitandloss", "balancesheet") + """
SELECT company_id, year, CAST(NULL AS DOUBLE) AS current_ratio,
  borrowings / nullif(equity, 0) AS debt_to_equity,
  net_profit / nullif(equity, 0) AS return_on_equity,
  operating_profit / nullif(coalesce(equity + borrowings, equity, borrowings), 0) AS return_on_capital_employed,
  net_profit / nullif(sales, 0) AS net_profit_margin,
  operating_profit / nullif(sales, 0) AS operating_profit_margin,
  profit_before_tax / nullif(interest, 0) AS interest_coverage_ratio,
  sales / nullif(total_assets, 0) AS asset_turnover_ratio
FROM (SELECT p.company_id, p.year, p.sales, p.operating_profit, p.profit_before_tax, p.interest, p.net_profit,
             b.borrowings, b.total_assets,
             coalesce(b.equity_capital + b.reserves, b.equity_capital, b.reserves) AS equity
      FROM l_profitandloss p JOIN l_balancesheet b ON p.company_id = b.company_id AND p.year = b.year)
"""

SECTOR_COMPANY_COUNTS_SQL = _ctes("sectors") + """
SELECT broad_sector, market_cap_category, count(*) AS companies FROM l_sectors GROUP BY ALL
"""

STATEMENT_COVERAGE_SQL = _ctes("profitandloss", "balancesheet", "cashflow", "financial_ratios", "stock_prices") + """
SELECT c.id AS company_id,
  (SELECT count(DISTINCT year) FROM l_profitandloss x WHERE x.company_id = c.id) AS pnl_periods,
  (SELECT count(DISTINCT year) FROM l_balancesheet x WHERE x.company_id = c.id) AS bs_periods,
  (SELECT count(DISTINCT year) FROM l_cashflow x WHERE x.company_id = c.id) AS cf_periods,
  (SELECT count(DISTINCT year) FROM l_financial_ratios x WHERE x.company_id = c.id) AS ratio_periods,
  (SELECT count(DISTINCT date) FROM l_stock_prices x WHERE x.company_id = c.id) AS price_days
FROM n_companies c
"""

LATEST_PERIOD_ROWS_SQL = _ctes("profitandloss", "financial_ratios") + f"""
SELECT 'profitandloss' AS table_name, company_id, year, CAST(id AS VARCHAR) AS id FROM {_latest("profitandloss", True)}
UNION ALL
SELECT 'financial_ratios', company_id, year, CAST(id AS VARCHAR) FROM {_latest("financial_ratios", False)}
"""

PEER_GROUP_ROE_RANK_SQL = _ctes("peer_groups", "financial_ratios") + f"""
, roe AS (SELECT company_id, return_on_equity_pct FROM {_latest("financial_ratios", False)}
          WHERE return_on_equity_pct IS NOT NULL)
SELECT p.peer_group_name, p.company_id, p.is_benchmark, r.return_on_equity_pct,
       CAST(rank() OVER (PARTITION BY p.peer_group_name ORDER BY r.return_on_equity_pct DESC) AS INTEGER) AS roe_rank,
       count(*) OVER (PARTITION BY p.peer_group_name) AS group_size
FROM l_peer_groups p JOIN roe r ON r.company_id = p.company_id
"""

RATIO_RECONCILIATION_SQL = _ctes("profitandloss", "balancesheet", "financial_ratios") + """
, computed AS (
  SELECT p.company_id, p.year, p.net_profit / nullif(coalesce(b.equity_capital + b.reserves, b.equity_capital, b.reserves), 0) AS roe,
         p.net_profit / nullif(p.sales, 0) AS npm,
         b.borrowings / nullif(coalesce(b.equity_capital + b.reserves, b.equity_capital, b.reserves), 0) AS de
  FROM l_profitandloss p JOIN l_balancesheet b ON p.company_id = b.company_id AND p.year = b.year)
SELECT c.company_id, c.year, c.npm * 100 AS computed_net_profit_margin_pct,
       f.net_profit_margin_pct AS supplied_net_profit_margin_pct, c.roe * 100 AS computed_return_on_equity_pct,
       f.return_on_equity_pct AS supplied_return_on_equity_pct, c.de AS computed_debt_to_equity,
       f.debt_to_equity AS supplied_debt_to_equity
FROM computed c JOIN l_financial_ratios f ON f.company_id = c.company_id AND f.year = c.year
"""

LATEST_STATEMENT_SNAPSHOT_SQL = _ctes("profitandloss", "balancesheet", "cashflow") + f"""
SELECT p.company_id, p.year, p.sales, p.net_profit, b.total_assets, b.borrowings, c.net_cash_flow
FROM {_latest("profitandloss", True)} p
LEFT JOIN l_balancesheet b ON b.company_id = p.company_id AND b.year = p.year
LEFT JOIN l_cashflow c ON c.company_id = p.company_id AND c.year = p.year
"""

NORMALISE_PROFITANDLOSS_SQL = _ctes("profitandloss") + """
SELECT id, company_id, year, sales, expenses, operating_profit, opm_percentage, other_income, interest, depreciation,
       profit_before_tax, tax_percentage, net_profit, eps, dividend_payout, source_file, source_row
FROM n_profitandloss
"""
