"""Quality-suite queries: each rule on its routed tables, the whole suite, and summaries.

Rules read the normalised tables (ids and companies as tickers, periods
canonical, measures read as numbers, missing tokens null) plus the raw text of
statement measures for the numeric-text rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.normalise import normalise_table
from ..operators.reconcile import parent_ids
from ..operators.union import union_all
from ..storage import new_run_folder, write_csv_report, write_parquet
from ..tables import ALL_TABLES, CHILD_TABLES, SPECS, STATEMENTS
from . import duckdb_sql
from .ingest import CORE_HEADER_ROW, SUPPORTING_HEADER_ROW, ingest_workbook_folders
from .tables import SourceTables


def _union(parts: Sequence[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        return Q.empty_failures(spark)
    return union_all(parts)


def _per_table(spark: SparkSession, root: str, names: Sequence[str], rule: Callable) -> DataFrame:
    t = SourceTables(spark, root)
    return _union([rule(t, t.validation(n), SPECS[n]) for n in names], spark)


def _row_rule(checks: Callable) -> Callable:
    return lambda t, df, spec: Q.apply_checks(df, checks(df, spec))


def dq01_primary_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose normalised id repeats within its table (all twelve tables)."""
    return _per_table(spark, root, [s.name for s in ALL_TABLES],
                      lambda t, df, spec: Q.dq01_primary_key_uniqueness(df, spec))


def dq02_company_year_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose (company, period) repeats within its table."""
    return _per_table(spark, root, Q.COMPANY_YEAR_TABLES,
                      lambda t, df, spec: Q.dq02_company_year_uniqueness(df, spec))


def dq03_foreign_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose company is not a listed company."""
    return _per_table(spark, root, [s.name for s in CHILD_TABLES],
                      lambda t, df, spec: Q.dq03_foreign_key_integrity(df, spec, t.parents()))


def dq04_balance_sheet_balance(spark: SparkSession, root: str, tolerance_pct: float = 1.0) -> DataFrame:
    """Balance sheets whose assets and liabilities differ by ``tolerance_pct`` percent or more."""
    return _per_table(spark, root, ["balancesheet"],
                      _row_rule(lambda df, spec: Q.dq04_checks(df, spec, tolerance_pct)))


def dq05_opm_cross_check(spark: SparkSession, root: str, tolerance_pct: float = 1.0) -> DataFrame:
    """Operating margins that disagree with operating profit over sales by more than the tolerance."""
    return _per_table(spark, root, ["profitandloss"],
                      _row_rule(lambda df, spec: Q.dq05_checks(df, spec, tolerance_pct)))


def dq06_positive_sales(spark: SparkSession, root: str) -> DataFrame:
    """Profit-and-loss rows with zero or negative sales."""
    return _per_table(spark, root, ["profitandloss"], _row_rule(Q.dq06_checks))


def dq07_net_cash_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Cash-flow rows whose net cash flow differs from the sum of the three activities."""
    return _per_table(spark, root, ["cashflow"], _row_rule(Q.dq07_checks))


def dq08_tax_rate_validity(spark: SparkSession, root: str) -> DataFrame:
    """Tax percentages outside zero to one hundred."""
    return _per_table(spark, root, ["profitandloss"], _row_rule(Q.dq08_checks))


def dq09_dividend_payout_cap(spark: SparkSession, root: str) -> DataFrame:
    """Dividend payouts above one hundred percent."""
    return _per_table(spark, root, ["profitandloss"], _row_rule(Q.dq09_checks))


def dq10_url_validity(spark: SparkSession, root: str) -> DataFrame:
    """Company link cells that do not start with an http or https scheme after stripping."""
    return _per_table(spark, root, ["companies"], _row_rule(Q.dq10_checks))


def dq11_eps_sign_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose net profit and earnings per share have opposite signs."""
    return _per_table(spark, root, ["profitandloss"], _row_rule(Q.dq11_checks))


def dq12_bse_profile_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Exchange profile links whose raw (unstripped) text lacks an http or https scheme."""
    return _per_table(spark, root, ["companies"], _row_rule(Q.dq12_checks))


def dq13_year_coverage(spark: SparkSession, root: str, minimum_years: int = 5) -> DataFrame:
    """Companies with fewer than ``minimum_years`` distinct profit-and-loss periods."""
    return _per_table(spark, root, ["profitandloss"],
                      lambda t, df, spec: Q.dq13_year_coverage(df, spec, minimum_years))


def dq14_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows that are exact copies of another row of the same table (lineage columns aside)."""
    return _per_table(spark, root, [s.name for s in ALL_TABLES],
                      lambda t, df, spec: Q.dq14_duplicate_records(df, spec))


def dq15_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (or missing columns) among required columns of companies and the statements."""
    def rule(t, df, spec):
        required = Q.REQUIRED_FIELDS[spec.name]
        return Q.apply_checks(df, Q.dq15_checks(df, spec, required)).unionByName(
            Q.dq15_missing_columns(spark, df, spec, required)
        )
    return _per_table(spark, root, list(Q.REQUIRED_FIELDS), rule)


def dq16_numeric_validity(spark: SparkSession, root: str) -> DataFrame:
    """Statement cells holding text that is not a number."""
    return _per_table(spark, root, [s.name for s in STATEMENTS], _row_rule(Q.dq16_checks))


def failures_of(t: SourceTables, minimum_years: int = 5, tolerance_pct: float = 1.0) -> DataFrame:
    """Failures of all tables that the folder has; absent ones report nothing."""
    frames = {s.name: t.validation(s.name) for s in ALL_TABLES if t.has(s.name)}
    parents = t.parents() if "companies" in frames else None
    return Q.validate_all(frames, parents, new_run_folder(t.spark, "quality_suite"), minimum_years, tolerance_pct)


def validate_all(spark: SparkSession, root: str, minimum_years: int = 5, tolerance_pct: float = 1.0) -> DataFrame:
    """The whole suite over all twelve tables: one bag of failures."""
    return failures_of(SourceTables(spark, root), minimum_years, tolerance_pct)


def delivery_failures(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Failures of a delivery of workbooks, before anything of it is loaded.

    All workbooks of a table, whichever of ``folders`` (globs allowed) they lie in,
    count as one table.  Companies are judged as unknown only if the delivery brings
    the companies.  Raises when there is no workbook.
    """
    run = new_run_folder(spark, "delivery_check")
    headers = {s.name: CORE_HEADER_ROW if s.core else SUPPORTING_HEADER_ROW for s in ALL_TABLES}
    tables = ingest_workbook_folders(spark, folders, header_rows=headers, run=f"{run}/ingest")
    frames = {name: normalise_table(df, SPECS[name], keep_raw_measures=True) for name, df in tables.items() if name in SPECS}
    parents = parent_ids(frames["companies"]) if "companies" in frames else None
    return Q.validate_all(frames, parents, f"{run}/failures")


def summarise_failures(failures: DataFrame) -> DataFrame:
    return failures.groupBy("rule_id", "severity", "table_name").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("company_id").alias("companies")
    )


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts and distinct companies per (rule, severity, table)."""
    return summarise_failures(validate_all(spark, root))


def company_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per company found in the failures: critical and warning counts and distinct rules."""
    return (
        validate_all(spark, root)
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count_if(F.col("severity") == Q.CRITICAL).alias("critical"),
            F.count_if(F.col("severity") == Q.WARNING).alias("warning"),
            F.count_distinct("rule_id").alias("rules"),
        )
    )


def save_validation_report(failures: DataFrame, report_path: str, stage_path: str) -> DataFrame:
    """Land the failures once as Parquet, write the CSV report from it, return the landed rows."""
    landed = write_parquet(failures, stage_path)
    write_csv_report(landed.select(*Q.FAILURE_COLUMNS), report_path)
    return landed


def validation_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Run the suite and save the failures as a CSV report (critical failures block nothing).

    The failures are landed once; the report and the returned rows are read from there.
    """
    run = new_run_folder(spark, "validation_report")
    report_path = report_path or f"{run}/validation_failures.csv"
    return save_validation_report(failures_of(SourceTables(spark, root)), report_path, f"{run}/failures")


# --------------------------------------------------------------------------- DuckDB restatement
# The whole suite restated in DuckDB over the raw tables; single rules, the
# summary and the scorecard follow from it.


def _suite_sql() -> str:
    d = duckdb_sql
    parts = []
    none = "CAST(NULL AS VARCHAR)"

    def row(rule, severity, table, company, year, column, message, source, where):
        col = none if column is None else f"'{column}'"
        return (f"SELECT '{rule}' AS rule_id, '{severity}' AS severity, '{table}' AS table_name, "
                f"{company} AS company_id, {year} AS year, {col} AS column_name, {message} AS message "
                f"FROM {source} WHERE {where}")

    for spec in ALL_TABLES:
        t = spec.name
        n = f"n_{t}"
        company = "company_id" if spec.has_company else none
        year = "year" if spec.has_year else none
        nid = "coalesce(CAST(id AS VARCHAR), 'MISSING')"
        parts.append(row("DQ-01", "CRITICAL", t, company if t != "companies" else none, year, "id",
                         f"'Duplicate primary key: ' || {nid}", n,
                         f"{nid} IN (SELECT {nid} FROM {n} GROUP BY 1 HAVING count(*) > 1)"))
        if t in Q.COMPANY_YEAR_TABLES:
            parts.append(row("DQ-02", "CRITICAL", t, "company_id", "year", None,
                             "'Duplicate company/year combination: ' || company_id || ' / ' || year", n,
                             f"(company_id, year) IN (SELECT (company_id, year) FROM {n} GROUP BY 1 HAVING count(*) > 1)"))
        if spec.has_company:
            parts.append(row("DQ-03", "CRITICAL", t, "company_id", year, "company_id",
                             "'Unknown company_id: ' || company_id", n,
                             "company_id NOT IN (SELECT company_id FROM parents)"))
        compared = [c for c in spec.column_names] + (["received_at"] if t == "stock_prices" else [])
        parts.append(row("DQ-14", "WARNING", t, company if t != "companies" else none, year, None,
                         "'Exact duplicate record detected.'",
                         f"(SELECT *, count(*) OVER (PARTITION BY {', '.join(compared)}) AS dup_n FROM {n})", "dup_n > 1"))
    bs, pnl, cf = "n_balancesheet", "n_profitandloss", "n_cashflow"
    pct = "abs(total_assets - total_liabilities) / abs(total_assets) * 100"
    parts.append(row("DQ-04", "WARNING", "balancesheet", "company_id", "year", "total_assets",
                     f"'Balance-sheet difference is ' || {d.two_dp(pct)} || '% (assets=' || {d.shown('total_assets')} "
                     f"|| ', liabilities=' || {d.shown('total_liabilities')} || ').'", bs,
                     f"total_assets IS NOT NULL AND total_liabilities IS NOT NULL AND total_assets <> 0 AND {pct} >= 1.0"))
    calc = "operating_profit / sales * 100"
    parts.append(row("DQ-05", "WARNING", "profitandloss", "company_id", "year", "opm_percentage",
                     f"'OPM mismatch: calculated=' || {d.two_dp(calc)} || '%, source=' || {d.two_dp('opm_percentage')} || '%.'",
                     pnl, f"sales IS NOT NULL AND operating_profit IS NOT NULL AND opm_percentage IS NOT NULL AND sales <> 0 "
                          f"AND abs({calc} - opm_percentage) > 1.0"))
    parts.append(row("DQ-06", "WARNING", "profitandloss", "company_id", "year", "sales",
                     f"'Sales must be positive: ' || {d.shown('sales')}", pnl, "sales <= 0"))
    total = "((operating_activity + investing_activity) + financing_activity)"
    parts.append(row("DQ-07", "WARNING", "cashflow", "company_id", "year", "net_cash_flow",
                     f"'Net cash mismatch: calculated=' || {d.shown(total)} || ', source=' || {d.shown('net_cash_flow')} || '.'",
                     cf, f"{total} IS NOT NULL AND net_cash_flow IS NOT NULL AND abs({total} - net_cash_flow) > 0.01"))
    parts.append(row("DQ-08", "WARNING", "profitandloss", "company_id", "year", "tax_percentage",
                     f"'Tax percentage outside 0-100: ' || {d.shown('tax_percentage')}", pnl,
                     "tax_percentage < 0 OR tax_percentage > 100"))
    parts.append(row("DQ-09", "WARNING", "profitandloss", "company_id", "year", "dividend_payout",
                     f"'Dividend payout exceeds 100%: ' || {d.shown('dividend_payout')}", pnl, "dividend_payout > 100"))
    for c in ("website", "nse_profile", "bse_profile", "chart_link"):
        s = d.strip(c)
        parts.append(row("DQ-10", "WARNING", "companies", "id", none, c, f"'Invalid URL: ' || {s}", "n_companies",
                         f"{c} IS NOT NULL AND {s} <> '' AND NOT (starts_with({s}, 'http://') OR starts_with({s}, 'https://'))"))
    detail = f"'net_profit=' || {d.shown('net_profit')} || ', eps=' || {d.shown('eps')} || '.'"
    parts.append(row("DQ-11", "WARNING", "profitandloss", "company_id", "year", "eps",
                     f"'Positive net profit with negative EPS: ' || {detail}", pnl, "net_profit > 0 AND eps < 0"))
    parts.append(row("DQ-11", "WARNING", "profitandloss", "company_id", "year", "eps",
                     f"'Negative net profit with positive EPS: ' || {detail}", pnl, "net_profit < 0 AND eps > 0"))
    parts.append(row("DQ-12", "WARNING", "companies", "id", none, "bse_profile", "'Invalid BSE profile: ' || bse_profile",
                     "n_companies", f"bse_profile IS NOT NULL AND {d.strip('bse_profile')} <> '' AND NOT "
                                    "(starts_with(bse_profile, 'http://') OR starts_with(bse_profile, 'https://'))"))
    parts.append(row("DQ-13", "WARNING", "profitandloss", "company_id", none, None,
                     "'Only ' || n || ' years of data available; minimum expected is 5.'",
                     f"(SELECT company_id, count(DISTINCT year) AS n FROM {pnl} GROUP BY company_id)", "n < 5"))
    parts.append(row("DQ-15", "CRITICAL", "profitandloss", "n_company_id", "n_year", "sales", "'Required value missing in sales.'",
                     d.raw_with_context("profitandloss"), f"sales IS NULL OR {d.missing('CAST(sales AS VARCHAR)')} IS NULL"))
    for t, cols in Q.REQUIRED_FIELDS.items():
        company = none if t == "companies" else "company_id"
        year = none if t == "companies" else "year"
        for c in (c for c in cols if c != "sales"):
            parts.append(row("DQ-15", "CRITICAL", t, company, year, c, f"'Required value missing in {c}.'", f"n_{t}",
                             f"{c} IS NULL"))
    for spec in (SPECS["profitandloss"], SPECS["balancesheet"], SPECS["cashflow"]):
        for m in spec.text_measures:
            raw = f"CAST({m} AS VARCHAR)"
            parts.append(row("DQ-16", "WARNING", spec.name, "n_company_id", "n_year", m,
                             f"'Non-numeric value found in numeric column: ' || {raw}", d.raw_with_context(spec.name),
                             f"{raw} IS NOT NULL AND {d.missing(raw)} IS NOT NULL AND {d.number(raw)} IS NULL"))
    return d.loaded_ctes(*[s.name for s in ALL_TABLES]) + "\nUNION ALL\n".join(parts)


VALIDATE_ALL_SQL = _suite_sql()
VALIDATION_REPORT_SQL = VALIDATE_ALL_SQL
FAILURE_SUMMARY_SQL = (
    "SELECT rule_id, severity, table_name, count(*) AS failures, count(DISTINCT company_id) AS companies "
    f"FROM ({VALIDATE_ALL_SQL}) GROUP BY ALL"
)
COMPANY_QUALITY_SCORECARD_SQL = (
    "SELECT company_id, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical, "
    "count(*) FILTER (WHERE severity = 'WARNING') AS warning, count(DISTINCT rule_id) AS rules "
    f"FROM ({VALIDATE_ALL_SQL}) WHERE company_id IS NOT NULL GROUP BY company_id"
)
DQ01_PRIMARY_KEY_UNIQUENESS_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-01'"
DQ02_COMPANY_YEAR_UNIQUENESS_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-02'"
DQ03_FOREIGN_KEY_INTEGRITY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-03'"
DQ04_BALANCE_SHEET_BALANCE_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-04'"
DQ05_OPM_CROSS_CHECK_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-05'"
DQ06_POSITIVE_SALES_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-06'"
DQ07_NET_CASH_CONSISTENCY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-07'"
DQ08_TAX_RATE_VALIDITY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-08'"
DQ09_DIVIDEND_PAYOUT_CAP_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-09'"
DQ10_URL_VALIDITY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-10'"
DQ11_EPS_SIGN_CONSISTENCY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-11'"
DQ12_BSE_PROFILE_PREFIX_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-12'"
DQ13_YEAR_COVERAGE_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-13'"
DQ14_DUPLICATE_RECORDS_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-14'"
DQ15_REQUIRED_FIELDS_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-15'"
DQ16_NUMERIC_VALIDITY_SQL = f"SELECT * FROM ({VALIDATE_ALL_SQL}) WHERE rule_id = 'DQ-16'"
