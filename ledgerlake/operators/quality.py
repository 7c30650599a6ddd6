"""The sixteen data-quality rules and the suite that runs them.

Every rule yields failure rows with seven text columns (rule id, severity,
table, company, period, column, message); the suite is their bag union.

Row rules (a verdict per row or cell) are expressed as ``Check`` objects so that
the suite can evaluate all of a table's row rules in one projection over one
scan (``inline`` of an array of optional failure structs).  Set rules
(duplicates, coverage, parent membership) need a grouping or a join; they
group with partial aggregation and join back, so a hot key is combined
map-side instead of being gathered into one task.  The suite serves all
duplicate rules of all tables from one table of repeated keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import digest_sql, ident, is_missing_token_sql, lit, num_sql, show_2dp_sql, show_number_sql, strip_ws_sql
from ..storage import write_parquet
from ..tables import SPECS, TableSpec
from .normalise import RAW_PREFIX, normalised_id
from .reconcile import flag_orphans, join_null_safe
from .membership import with_likely
from .union import union_all

FAILURE_COLUMNS = ("rule_id", "severity", "table_name", "company_id", "year", "column_name", "message")
FAILURE_SCHEMA = StructType([StructField(c, StringType(), True) for c in FAILURE_COLUMNS])
CRITICAL = "CRITICAL"
WARNING = "WARNING"
URL_COLUMNS = ("website", "nse_profile", "bse_profile", "chart_link")
_URL_SCHEME = r"^https?://"

# Required columns per table for the required-value rule.
REQUIRED_FIELDS: Mapping[str, tuple[str, ...]] = {
    "companies": ("id", "company_name"),
    "profitandloss": ("id", "company_id", "year", "sales"),
    "balancesheet": ("id", "company_id", "year"),
    "cashflow": ("id", "company_id", "year"),
}
# Tables checked for repeated (company, period) pairs.
COMPANY_YEAR_TABLES = ("profitandloss", "balancesheet", "cashflow", "annual_reports", "market_cap", "financial_ratios")


def _q(v: str | None) -> str:
    """SQL literal of an optional text."""
    return "CAST(NULL AS STRING)" if v is None else lit(v)


def context(df: DataFrame, spec: TableSpec) -> tuple[str, str]:
    """SQL of the company and period of a failure (null where the table has none)."""
    company = ident("company_id") if "company_id" in df.columns else "CAST(NULL AS STRING)"
    year = ident("year") if "year" in df.columns else "CAST(NULL AS STRING)"
    return company, year


def failure_sql(rule_id: str, severity: str, table: str, company: str, year: str, column: str | None,
                message: str) -> str:
    """SQL of one failure record (``column`` is a literal column name or None)."""
    return (
        f"named_struct('rule_id', {lit(rule_id)}, 'severity', {lit(severity)}, 'table_name', {lit(table)}, "
        f"'company_id', CAST({company} AS STRING), 'year', CAST({year} AS STRING), "
        f"'column_name', {_q(column)}, 'message', CAST({message} AS STRING))"
    )


@dataclass(frozen=True)
class Check:
    """A row rule: a failing condition and the failure it produces, both as SQL text."""

    fails: str
    record: str


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All failures of a list of row rules, in one pass over ``df``."""
    if not checks:
        return empty_failures(df.sparkSession)
    optional = ", ".join(f"CASE WHEN coalesce({c.fails}, false) THEN {c.record} END" for c in checks)
    return df.select(F.expr(f"inline(array_compact(array({optional})))")).select(*FAILURE_COLUMNS)


def empty_failures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FAILURE_SCHEMA)


def _literal_failures(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FAILURE_SCHEMA)


# --------------------------------------------------------------------------- set rules


def _rows_with_repeated_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (null equal to null) occurs in two or more rows."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*keys)
    return join_null_safe(df, repeated, keys, "left_semi")


def _emit(df: DataFrame, record_sql: str) -> DataFrame:
    return df.select(F.expr(record_sql).alias("f")).select("f.*")


def dq01_primary_key_uniqueness(df: DataFrame, spec: TableSpec) -> DataFrame:
    if "id" not in df.columns:
        return _literal_failures(
            df.sparkSession,
            [("DQ-01", CRITICAL, spec.name, None, None, "id", "Required primary-key column 'id' is missing.")],
        )
    keyed = df.withColumn("__id", normalised_id(spec))
    company, year = context(df, spec)
    if spec.name == "companies":
        company = "CAST(NULL AS STRING)"
    dup = _rows_with_repeated_key(keyed, ["__id"])
    msg = "concat('Duplicate primary key: ', coalesce(`__id`, 'None'))"
    return _emit(dup, failure_sql("DQ-01", CRITICAL, spec.name, company, year, "id", msg))


def dq02_company_year_uniqueness(df: DataFrame, spec: TableSpec) -> DataFrame:
    if "company_id" not in df.columns or "year" not in df.columns:
        return empty_failures(df.sparkSession)
    dup = _rows_with_repeated_key(df, ["company_id", "year"])
    msg = "concat('Duplicate company/year combination: ', coalesce(company_id, 'None'), ' / ', coalesce(year, 'None'))"
    return _emit(dup, failure_sql("DQ-02", CRITICAL, spec.name, "company_id", "year", None, msg))


def dq03_foreign_key_integrity(df: DataFrame, spec: TableSpec, parents: DataFrame) -> DataFrame:
    """Rows whose non-null company is not a listed company (``parents``: column ``company_id``)."""
    if "company_id" not in df.columns:
        return empty_failures(df.sparkSession)
    company, year = context(df, spec)
    unknown = df.where(F.col("company_id").isNotNull()).join(parents, "company_id", "left_anti")
    msg = "concat('Unknown company_id: ', company_id)"
    return _emit(unknown, failure_sql("DQ-03", CRITICAL, spec.name, company, year, "company_id", msg))


def dq13_year_coverage(df: DataFrame, spec: TableSpec, minimum_years: int = 5) -> DataFrame:
    if "company_id" not in df.columns or "year" not in df.columns:
        return empty_failures(df.sparkSession)
    counts = (
        df.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count_distinct("year").alias("n"))
        .where(F.col("n") < minimum_years)
    )
    msg = f"concat('Only ', CAST(n AS STRING), {lit(f' years of data available; minimum expected is {minimum_years}.')})"
    return _emit(counts, failure_sql("DQ-13", WARNING, spec.name, "company_id", "CAST(NULL AS STRING)", None, msg))


def dq14_duplicate_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    compared = [c for c in df.columns if c not in ("source_file", "source_row") and not c.startswith(RAW_PREFIX)]
    company, year = context(df, spec)
    if spec.name == "companies":
        company = "CAST(NULL AS STRING)"
    dup = _rows_with_repeated_key(df, compared)
    msg = "'Exact duplicate record detected.'"
    return _emit(dup, failure_sql("DQ-14", WARNING, spec.name, company, year, None, msg))


def dq15_missing_columns(spark: SparkSession, df: DataFrame, spec: TableSpec, required: Sequence[str]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    return _literal_failures(
        spark, [("DQ-15", CRITICAL, spec.name, None, None, c, f"Required column missing: {c}") for c in missing]
    )


# --------------------------------------------------------------------------- row rules


def dq04_checks(df: DataFrame, spec: TableSpec, tolerance_pct: float = 1.0) -> list[Check]:
    if not {"total_assets", "total_liabilities"} <= set(df.columns):
        return []
    pct = "(try_divide(abs(total_assets - total_liabilities), abs(total_assets)) * 100)"
    fails = f"total_assets IS NOT NULL AND total_liabilities IS NOT NULL AND total_assets != 0 AND {pct} >= {float(tolerance_pct)!r}"
    msg = (
        f"concat('Balance-sheet difference is ', {show_2dp_sql(pct)}, '% (assets=', {show_number_sql('total_assets')}, "
        f"', liabilities=', {show_number_sql('total_liabilities')}, ').')"
    )
    company, year = context(df, spec)
    return [Check(fails, failure_sql("DQ-04", WARNING, spec.name, company, year, "total_assets", msg))]


def dq05_checks(df: DataFrame, spec: TableSpec, tolerance_pct: float = 1.0) -> list[Check]:
    if not {"sales", "operating_profit", "opm_percentage"} <= set(df.columns):
        return []
    calc = "(try_divide(operating_profit, sales) * 100)"
    fails = (
        "sales IS NOT NULL AND operating_profit IS NOT NULL AND opm_percentage IS NOT NULL AND sales != 0 "
        f"AND abs({calc} - opm_percentage) > {float(tolerance_pct)!r}"
    )
    msg = f"concat('OPM mismatch: calculated=', {show_2dp_sql(calc)}, '%, source=', {show_2dp_sql('opm_percentage')}, '%.')"
    company, year = context(df, spec)
    return [Check(fails, failure_sql("DQ-05", WARNING, spec.name, company, year, "opm_percentage", msg))]


def dq06_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    if "sales" not in df.columns:
        return []
    company, year = context(df, spec)
    msg = f"concat('Sales must be positive: ', {show_number_sql('sales')})"
    return [Check("sales <= 0", failure_sql("DQ-06", WARNING, spec.name, company, year, "sales", msg))]


def dq07_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    cols = ("operating_activity", "investing_activity", "financing_activity", "net_cash_flow")
    if not set(cols) <= set(df.columns):
        return []
    total = "((operating_activity + investing_activity) + financing_activity)"
    fails = " AND ".join(f"{c} IS NOT NULL" for c in cols) + f" AND abs({total} - net_cash_flow) > 0.01"
    msg = (
        f"concat('Net cash mismatch: calculated=', {show_number_sql(total)}, ', source=', "
        f"{show_number_sql('net_cash_flow')}, '.')"
    )
    company, year = context(df, spec)
    return [Check(fails, failure_sql("DQ-07", WARNING, spec.name, company, year, "net_cash_flow", msg))]


def dq08_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    if "tax_percentage" not in df.columns:
        return []
    company, year = context(df, spec)
    msg = f"concat('Tax percentage outside 0-100: ', {show_number_sql('tax_percentage')})"
    return [Check("tax_percentage < 0 OR tax_percentage > 100",
                  failure_sql("DQ-08", WARNING, spec.name, company, year, "tax_percentage", msg))]


def dq09_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    if "dividend_payout" not in df.columns:
        return []
    company, year = context(df, spec)
    msg = f"concat('Dividend payout exceeds 100%: ', {show_number_sql('dividend_payout')})"
    return [Check("dividend_payout > 100",
                  failure_sql("DQ-09", WARNING, spec.name, company, year, "dividend_payout", msg))]


def dq10_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    checks = []
    for c in URL_COLUMNS:
        if c not in df.columns:
            continue
        stripped = strip_ws_sql(ident(c))
        fails = f"{ident(c)} IS NOT NULL AND {stripped} != '' AND NOT {stripped} RLIKE {lit(_URL_SCHEME)}"
        msg = f"concat('Invalid URL: ', {stripped})"
        checks.append(Check(fails, failure_sql("DQ-10", WARNING, spec.name, "id", "CAST(NULL AS STRING)", c, msg)))
    return checks


def dq11_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    if not {"net_profit", "eps"} <= set(df.columns):
        return []
    detail = f"concat('net_profit=', {show_number_sql('net_profit')}, ', eps=', {show_number_sql('eps')}, '.')"
    company, year = context(df, spec)
    return [
        Check("net_profit > 0 AND eps < 0", failure_sql(
            "DQ-11", WARNING, spec.name, company, year, "eps",
            f"concat('Positive net profit with negative EPS: ', {detail})")),
        Check("net_profit < 0 AND eps > 0", failure_sql(
            "DQ-11", WARNING, spec.name, company, year, "eps",
            f"concat('Negative net profit with positive EPS: ', {detail})")),
    ]


def dq12_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    if "bse_profile" not in df.columns:
        return []
    fails = f"bse_profile IS NOT NULL AND {strip_ws_sql('bse_profile')} != '' AND NOT bse_profile RLIKE {lit(_URL_SCHEME)}"
    msg = "concat('Invalid BSE profile: ', bse_profile)"
    return [Check(fails, failure_sql("DQ-12", WARNING, spec.name, "id", "CAST(NULL AS STRING)", "bse_profile", msg))]


def dq15_checks(df: DataFrame, spec: TableSpec, required: Sequence[str]) -> list[Check]:
    company, year = context(df, spec)
    if spec.name == "companies":
        company = "CAST(NULL AS STRING)"
    checks = []
    for c in required:
        if c not in df.columns:
            continue
        # A measure that holds text is not missing; the numeric-text rule reports it.
        raw = ident(f"{RAW_PREFIX}{c}")
        fails = f"{raw} IS NULL OR {is_missing_token_sql(raw)}" if f"{RAW_PREFIX}{c}" in df.columns else f"{ident(c)} IS NULL"
        checks.append(Check(fails, failure_sql("DQ-15", CRITICAL, spec.name, company, year, c,
                                               lit(f"Required value missing in {c}."))))
    return checks


def dq16_checks(df: DataFrame, spec: TableSpec) -> list[Check]:
    company, year = context(df, spec)
    checks = []
    for c in spec.text_measures:
        raw = ident(f"{RAW_PREFIX}{c}")
        if f"{RAW_PREFIX}{c}" not in df.columns:
            continue
        fails = f"{raw} IS NOT NULL AND NOT {is_missing_token_sql(raw)} AND {num_sql(raw)} IS NULL"
        msg = f"concat('Non-numeric value found in numeric column: ', {raw})"
        checks.append(Check(fails, failure_sql("DQ-16", WARNING, spec.name, company, year, c, msg)))
    return checks


# --------------------------------------------------------------------------- the suite


def row_checks(df: DataFrame, spec: TableSpec, tolerance_pct: float = 1.0) -> list[Check]:
    """Every row rule routed to ``spec``'s table, in rule order."""
    name = spec.name
    checks: list[Check] = []
    if name == "balancesheet":
        checks += dq04_checks(df, spec, tolerance_pct)
    if name == "profitandloss":
        checks += dq05_checks(df, spec, tolerance_pct) + dq06_checks(df, spec)
    if name == "cashflow":
        checks += dq07_checks(df, spec)
    if name == "profitandloss":
        checks += dq08_checks(df, spec) + dq09_checks(df, spec)
    if name == "companies":
        checks += dq10_checks(df, spec)
    if name == "profitandloss":
        checks += dq11_checks(df, spec)
    if name == "companies":
        checks += dq12_checks(df, spec)
    if name in REQUIRED_FIELDS:
        checks += dq15_checks(df, spec, REQUIRED_FIELDS[name])
    checks += dq16_checks(df, spec)
    return checks


def table_failures(df: DataFrame, spec: TableSpec, parents: DataFrame, minimum_years: int = 5,
                   tolerance_pct: float = 1.0) -> DataFrame:
    """All failures of one table: fused row rules plus the set rules."""
    spark = df.sparkSession
    parts = [dq01_primary_key_uniqueness(df, spec)]
    if spec.name in COMPANY_YEAR_TABLES:
        parts.append(dq02_company_year_uniqueness(df, spec))
    if spec.has_company:
        parts.append(dq03_foreign_key_integrity(df, spec, parents))
    parts.append(apply_checks(df, row_checks(df, spec, tolerance_pct)))
    if spec.name == "profitandloss":
        parts.append(dq13_year_coverage(df, spec, minimum_years))
    parts.append(dq14_duplicate_records(df, spec))
    if spec.name in REQUIRED_FIELDS:
        parts.append(dq15_missing_columns(spark, df, spec, REQUIRED_FIELDS[spec.name]))
    return union_all(parts)


def unique_keys(df: DataFrame, spec: TableSpec) -> dict[str, list[str]]:
    """Columns that must not repeat in the table, by the rule that says so."""
    keys = {"DQ-01": ["id"]} | ({"DQ-02": ["company_id", "year"]} if spec.name in COMPANY_YEAR_TABLES else {})
    return {rule: columns for rule, columns in keys.items() if set(columns) <= set(df.columns)}


def repeated_keys(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Keys of all tables that two or more rows share: table_name, rule_id, digest (``a``, ``b``) and number of rows.

    Reads the key columns alone and groups the keys of all rules and tables once.
    """
    parts = []
    for name, df in frames.items():
        keys = [
            f"named_struct('table_name', {lit(name)}, 'rule_id', {lit(rule)}, 'key', {digest_sql(columns, f'{name} {rule}')})"
            for rule, columns in unique_keys(df, SPECS[name]).items()
        ]
        if keys:
            parts.append(df.select(F.expr(f"inline(array({', '.join(keys)}))")))
    counted = union_all(parts).groupBy("table_name", "rule_id", "key.a", "key.b").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where("rows > 1")


def candidate_failures(df: DataFrame, spec: TableSpec, parents: DataFrame | None, tolerance_pct: float) -> DataFrame:
    """Failures of the row rules, and for each key of a row the failure that it is if the key repeats.

    ``key`` is null for certain failures.  ``content`` is a digest of the whole row,
    by which exact copies are told among the rows that share an id.
    """
    company, year = context(df, spec)
    checks = row_checks(df, spec, tolerance_pct)
    if parents is not None and "company_id" in df.columns:
        df = flag_orphans(df, parents, "__unknown")
        message = "concat('Unknown company_id: ', company_id)"
        checks.append(Check("`__unknown` AND company_id IS NOT NULL",
                            failure_sql("DQ-03", CRITICAL, spec.name, company, year, "company_id", message)))
    compared = [c for c in df.columns if c not in ("source_file", "source_row", "__unknown") and not c.startswith(RAW_PREFIX)]
    messages = {
        "DQ-01": "concat('Duplicate primary key: ', coalesce(CAST(id AS STRING), 'MISSING'))",
        "DQ-02": "concat('Duplicate company/year combination: ', coalesce(company_id, 'None'), ' / ', coalesce(year, 'None'))",
    }
    none = "CAST(NULL AS STRUCT<a: BIGINT, b: BIGINT>)"
    found = [
        f"CASE WHEN coalesce({c.fails}, false) THEN named_struct('key', {none}, 'content', {none}, 'failure', {c.record}) END"
        for c in checks
    ]
    for rule, columns in unique_keys(df, spec).items():
        record = failure_sql(rule, CRITICAL, spec.name, "CAST(NULL AS STRING)" if spec.name == "companies" else company, year,
                             "id" if rule == "DQ-01" else None, messages[rule])
        content = digest_sql(compared, spec.name) if rule == "DQ-01" else none
        found.append(f"named_struct('key', {digest_sql(columns, f'{spec.name} {rule}')}, 'content', {content}, 'failure', {record})")
    return df.select(F.expr(f"inline(array_compact(array({', '.join(found)})))"))


def possible_failures(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of ``candidate_failures`` that are certain or whose key may be among the ``repeated`` ones.

    Most rows have no repeated key and are left out before anything of them is shuffled,
    however many keys repeat.
    """
    likely = with_likely(found.withColumn("a", F.col("key.a")), "a", repeated.select("a"))
    return likely.where("key IS NULL OR _likely").select(*found.columns)


def actual_failures(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """Those of ``candidate_failures`` that are certain or whose key is among the ``repeated`` ones (``a``, ``b``)."""
    repeats = found.where("key IS NOT NULL").select("*", "key.*").join(repeated, ["a", "b"], "left_semi")
    return found.where("key IS NULL").select("content", "failure").unionAll(repeats.select("content", "failure"))


def exact_copies(repeated_ids: DataFrame) -> DataFrame:
    """A failure for every row that equals another, from the failures of rows whose id repeats."""
    groups = repeated_ids.groupBy("content", "failure.table_name", "failure.company_id", "failure.year")
    groups = groups.agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Copies are written out in steps, so a group of any size fits into memory.
    steps = groups.withColumn("first", F.explode(F.expr("sequence(1, n, 100000)")))
    rows = steps.withColumn("copy", F.explode(F.expr("sequence(first, least(first + 99999, n))")))
    return rows.select(
        F.lit("DQ-14").alias("rule_id"), F.lit(WARNING).alias("severity"), "table_name", "company_id", "year",
        F.lit(None).cast("string").alias("column_name"), F.lit("Exact duplicate record detected.").alias("message"),
    )


def validate_all(frames: Mapping[str, DataFrame], parents: DataFrame | None, folder: str, minimum_years: int = 5,
                 tolerance_pct: float = 1.0) -> DataFrame:
    """Bag union of every rule over every table present in ``frames`` (validation frames).

    Every table is scanned twice: for its keys, and for everything else.  The keys that
    repeat, of all tables together, are written first and looked up for the rows' keys.
    What may fail is written too, and exact copies are looked for among its rows, since
    copies share their id.  These and the ids of ``parents`` lie below ``folder``, a new one.  Without ``parents``
    no company is judged as unknown.
    """
    if not frames:
        raise ValueError("no tables to validate")
    spark = next(iter(frames.values())).sparkSession
    if parents is not None:
        # Once written, their size is known, so no table is shuffled by company, where one may have most rows.
        parents = write_parquet(parents, f"{folder}/companies")
    found = union_all([candidate_failures(df, SPECS[name], parents, tolerance_pct) for name, df in frames.items()])
    repeated = write_parquet(repeated_keys(frames).select("a", "b"), f"{folder}/keys")
    failed = actual_failures(write_parquet(possible_failures(found, repeated), f"{folder}/possible"), repeated)
    parts = [failed.select("failure.*"), exact_copies(failed.where("content IS NOT NULL"))]
    if "profitandloss" in frames:
        parts.append(dq13_year_coverage(frames["profitandloss"], SPECS["profitandloss"], minimum_years))
    for name, df in frames.items():
        if "id" not in df.columns:
            parts.append(dq01_primary_key_uniqueness(df, SPECS[name]))
        if set(REQUIRED_FIELDS.get(name, ())) - set(df.columns):
            parts.append(dq15_missing_columns(spark, df, SPECS[name], REQUIRED_FIELDS[name]))
    return union_all(parts)
