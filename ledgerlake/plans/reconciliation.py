"""Reconciliation queries: identifier and period mappings, orphans, keep-first,
conflicts, restatements, integrity and column contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.union import union_all
from ..functions import MISSING, MISSING_TOKENS, PARSE_ERROR, company_key, is_numeric_cell, normalise_header, num, ticker
from ..functions.periods import with_fiscal_period
from ..operators.normalise import normalised_id
from ..operators.reconcile import (
    conflict_report as conflict_report_rows,
    conflict_rows,
    join_null_safe,
    kept_report,
    orphan_report,
    orphans,
    parent_ids,
)
from ..storage import new_run_folder, write_parquet
from ..tables import ALL_TABLES, CHILD_TABLES, KEYED_TABLES, SPECS, STATEMENTS, YEAR_TABLES
from . import duckdb_sql as _d
from .tables import SourceTables


# --------------------------------------------------------------------------- value mappings


def normalise_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw ticker spelling (companies ids and all company_id cells) with its canonical forms."""
    t = SourceTables(spark, root)
    raw = [t.raw("companies").select(F.col("id").cast("string").alias("raw_value"))]
    raw += [t.raw(s.name).select(F.col("company_id").cast("string").alias("raw_value")) for s in CHILD_TABLES]
    values = union_all(raw).distinct()
    return values.select("raw_value", ticker("raw_value").alias("ticker"), company_key("raw_value").alias("company_id"))


def normalise_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw period spelling of the tables with a period column, with its canonical period."""
    t = SourceTables(spark, root)
    values = union_all([t.raw(s.name).select(F.col("year").cast("string").alias("raw_year")) for s in YEAR_TABLES])
    return with_fiscal_period(values.distinct(), "raw_year", "year")


def numeric_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw measure cell of the three statements with its numeric reading."""
    t = SourceTables(spark, root)
    cells = union_all([
        t.raw(s.name).select(F.col(m).cast("string").alias("raw_cell"))
        for s in STATEMENTS
        for m in s.text_measures
    ]).distinct()
    return cells.select("raw_cell", num("raw_cell").alias("value"), is_numeric_cell("raw_cell").alias("numeric"))


def period_parse_errors(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Raw rows whose period cannot be parsed, with the raw spelling; written as a report."""
    t = SourceTables(spark, root)
    parts = []
    for s in YEAR_TABLES:
        raw = t.raw(s.name).select(
            F.col("id"),
            F.col("company_id"),
            F.col("year").cast("string").alias("raw_year"),
        )
        canon = with_fiscal_period(raw, "raw_year", "__period")
        parts.append(
            canon.where(F.col("__period") == PARSE_ERROR).select(
                F.lit(s.name).alias("table_name"),
                _normalised_text_id(s).alias("id"),
                company_key("company_id").alias("company_id"),
                "raw_year",
            )
        )
    report_path = report_path or f"{new_run_folder(spark, 'period_parse_errors')}/report"
    return write_parquet(union_all(parts), report_path)


def _normalised_text_id(spec):
    if spec.id_type == "string":
        return company_key("id")
    return F.coalesce(F.col("id").cast("string"), F.lit(MISSING))


# --------------------------------------------------------------------------- orphans and integrity


def orphan_rows(t: SourceTables) -> DataFrame:
    return union_all([orphan_report(orphans(t.normalised(s.name), t.parents()), s) for s in CHILD_TABLES])


def orphan_quarantine(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Child rows whose company is not a listed company; written as a quarantine report."""
    report_path = report_path or f"{new_run_folder(spark, 'orphan_quarantine')}/report"
    return write_parquet(orphan_rows(SourceTables(spark, root)), report_path)


def orphan_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per unknown company id: the tables it occurs in and its number of orphan rows."""
    return (
        orphan_rows(SourceTables(spark, root))
        .groupBy("company_id")
        .agg(F.sort_array(F.collect_set("table_name")).alias("tables"), F.count(F.lit(1)).alias("rows"))
    )


def integrity_scan_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored child rows whose company is not a stored company id (``MISSING`` and null included)."""
    parents = parent_ids(tables["companies"])
    parts = []
    for s in CHILD_TABLES:
        if s.name not in tables:
            continue
        df = tables[s.name]
        missing = df.join(parents, "company_id", "left_anti")  # null companies never match, so they stay
        parts.append(missing.select(
            F.lit(s.name).alias("table_name"),
            normalised_id(s).alias("id"),
            F.col("company_id"),
            F.lit("companies").alias("parent_table"),
        ))
    return union_all(parts)


def integrity_scan(spark: SparkSession, root: str) -> DataFrame:
    """Child rows pointing at no company, over the normalised tables (no quarantine, no de-duplication)."""
    t = SourceTables(spark, root)
    return integrity_scan_of({s.name: t.normalised(s.name) for s in ALL_TABLES})


# --------------------------------------------------------------------------- keep-first and conflicts


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Per table and business key, the row the load keeps (first in source order)."""
    t = SourceTables(spark, root)
    return union_all([kept_report(t.groups(s.name), s) for s in KEYED_TABLES])


def conflict_rows_of(t: SourceTables) -> DataFrame:
    return union_all([
        conflict_report_rows(conflict_rows(t.non_orphans(s.name), s.business_key, t.groups(s.name)), s)
        for s in KEYED_TABLES
    ])


def conflict_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Every row of a business key whose rows disagree in content; written as a report."""
    report_path = report_path or f"{new_run_folder(spark, 'conflict_report')}/report"
    return write_parquet(conflict_rows_of(SourceTables(spark, root)), report_path)


def duplicate_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table: raw rows, orphans, kept rows, dropped duplicates and conflicting rows."""
    t = SourceTables(spark, root)
    parts = []
    conflicts = conflict_rows_of(t).groupBy("table_name").agg(F.count(F.lit(1)).alias("conflict_rows"))
    for s in ALL_TABLES:
        source = t.raw(s.name).agg(F.count(F.lit(1)).alias("v")).select(F.lit("source").alias("k"), "v")
        if s.has_company and s.name != "companies":
            orphan = orphans(t.normalised(s.name), t.parents()).agg(F.count(F.lit(1)).alias("v"))
        else:
            orphan = spark.range(1).select(F.lit(0).cast("bigint").alias("v"))
        kept = t.loaded(s.name).agg(F.count(F.lit(1)).alias("v"))
        parts.append(
            source.unionByName(orphan.select(F.lit("orphan").alias("k"), "v"))
            .unionByName(kept.select(F.lit("kept").alias("k"), "v"))
            .agg(*[F.sum(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k) for k in ("source", "orphan", "kept")])
            .select(
                F.lit(s.name).alias("table_name"),
                F.col("source").alias("source_rows"),
                F.col("orphan").alias("orphan_rows"),
                F.col("kept").alias("kept_rows"),
            )
        )
    counts = union_all(parts)
    return counts.join(conflicts, "table_name", "left").select(
        "table_name",
        "source_rows",
        "orphan_rows",
        "kept_rows",
        (F.col("source_rows") - F.col("orphan_rows") - F.col("kept_rows")).alias("dropped_duplicate_rows"),
        F.coalesce(F.col("conflict_rows"), F.lit(0)).cast("bigint").alias("conflict_rows"),
    )


def restatement_diffs(spark: SparkSession, root: str) -> DataFrame:
    """For restated statement periods: each figure where a dropped row differs from the kept row (raw text)."""
    t = SourceTables(spark, root)
    parts = []
    for s in STATEMENTS:
        rows = t.validation(s.name).join(t.parents(), "company_id", "left_semi")
        raw_cols = [f"raw__{m}" for m in s.text_measures if f"raw__{m}" in rows.columns]
        texts = [F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in raw_cols]
        rows = rows.select("id", "company_id", "year", "source_file", "source_row", *texts)
        kept = rows.groupBy("company_id", "year").agg(
            F.min_by(F.struct(*rows.columns), F.struct("source_file", "source_row")).alias("k")
        ).select(
            "company_id", "year",
            *[F.col(f"k.{c}").alias(f"kept_{c}") for c in ["id", "source_file", "source_row"] + raw_cols],
        )
        paired = join_null_safe(rows, kept, ["company_id", "year"], "inner").where(
            ~(F.col("source_file").eqNullSafe(F.col("kept_source_file"))
              & F.col("source_row").eqNullSafe(F.col("kept_source_row")))
        )
        cells = F.array(*[
            F.struct(
                F.lit(c[len("raw__"):]).alias("column_name"),
                F.col(f"kept_{c}").alias("kept_value"),
                F.col(c).alias("other_value"),
            )
            for c in raw_cols
        ])
        diffs = paired.select(
            "company_id", "year", F.col("kept_id"), F.col("id").alias("other_id"), F.inline(cells)
        ).where(~F.col("kept_value").eqNullSafe(F.col("other_value")))
        parts.append(diffs.select(
            F.lit(s.name).alias("table_name"), "company_id", "year", "column_name",
            "kept_id", "kept_value", "other_id", "other_value",
        ))
    return union_all(parts)


# --------------------------------------------------------------------------- column contracts


def column_contract(df: DataFrame, expected: tuple[str, ...]) -> list[str]:
    """Expected columns absent from ``df`` (headers compared after normalisation), in expected order."""
    present = {normalise_header(c) for c in df.columns}
    return [c for c in expected if c not in present]


def column_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Per table: expected columns missing from its header; extra columns are allowed."""
    t = SourceTables(spark, root)
    rows = []
    for s in ALL_TABLES:
        missing = column_contract(t.raw(s.name), s.column_names)
        rows.append((s.name, missing, not missing))
    return spark.createDataFrame(rows, "table_name string, missing_columns array<string>, ok boolean")



# --------------------------------------------------------------------------- DuckDB restatement

NORMALISE_TICKERS_SQL = "SELECT raw_value, " + _d.ticker("raw_value") + " AS ticker, " + _d.company("raw_value") + (
    " AS company_id FROM (SELECT DISTINCT raw_value FROM (SELECT CAST(id AS VARCHAR) AS raw_value FROM companies"
    + "".join(f" UNION ALL SELECT CAST(company_id AS VARCHAR) FROM {s.name}" for s in CHILD_TABLES)
    + "))"
)

NORMALISE_PERIODS_SQL = "SELECT raw_year, year FROM " + _d.with_period(
    "(SELECT DISTINCT raw_year FROM (" + " UNION ALL ".join(
        f"SELECT CAST(year AS VARCHAR) AS raw_year FROM {s.name}" for s in YEAR_TABLES) + "))",
    column="raw_year", out="year",
)

NUMERIC_CELLS_SQL = (
    "SELECT raw_cell, " + _d.number("raw_cell") + " AS value, (raw_cell IS NOT NULL AND "
    + _d.number("raw_cell") + " IS NOT NULL) AS numeric FROM (SELECT DISTINCT raw_cell FROM ("
    + " UNION ALL ".join(f"SELECT CAST({m} AS VARCHAR) AS raw_cell FROM {s.name}" for s in STATEMENTS for m in s.text_measures)
    + "))"
)

ORPHAN_QUARANTINE_SQL = _d.loaded_ctes(*[s.name for s in CHILD_TABLES]) + " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, company_id, CAST(id AS VARCHAR) AS source_id, 'INVALID_FOREIGN_KEY' AS issue "
    f"FROM n_{s.name} WHERE company_id NOT IN (SELECT company_id FROM parents)"
    for s in CHILD_TABLES
)

INTEGRITY_SCAN_SQL = _d.loaded_ctes(*[s.name for s in CHILD_TABLES]) + " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST(id AS VARCHAR) AS id, company_id, 'companies' AS parent_table "
    f"FROM n_{s.name} WHERE company_id NOT IN (SELECT company_id FROM parents)"
    for s in CHILD_TABLES
)

DEDUPE_KEEP_FIRST_SQL = _d.loaded_ctes(*[s.name for s in KEYED_TABLES]) + " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, CAST({s.business_key[0]} AS VARCHAR) AS key_1, "
    + (f"CAST({s.business_key[1]} AS VARCHAR)" if len(s.business_key) > 1 else "CAST(NULL AS VARCHAR)")
    + f" AS key_2, CAST(id AS VARCHAR) AS kept_id, source_file, source_row FROM l_{s.name}"
    for s in KEYED_TABLES
)


def _orphan_rows_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, company_id, CAST(id AS VARCHAR) AS source_id, 'INVALID_FOREIGN_KEY' AS issue "
        f"FROM n_{s.name} WHERE company_id NOT IN (SELECT company_id FROM parents)"
        for s in CHILD_TABLES
    )


ORPHAN_TICKER_SUMMARY_SQL = _d.loaded_ctes(*[s.name for s in CHILD_TABLES]) + (
    "SELECT company_id, list_sort(list(DISTINCT table_name)) AS tables, count(*) AS rows "
    f"FROM ({_orphan_rows_sql()}) GROUP BY company_id"
)


def _conflicts_sql(name: str) -> str:
    spec = SPECS[name]
    keys = list(spec.business_key)
    content = [c for c in spec.column_names if c != "id"]
    kept = f"(SELECT * FROM n_{name} WHERE company_id IN (SELECT company_id FROM parents))"
    bad = f"(SELECT {', '.join(keys)} FROM {kept} GROUP BY ALL HAVING count(DISTINCT row({', '.join(content)})) > 1)"
    match = " AND ".join(f"r.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    key_2 = f"CAST(r.{keys[1]} AS VARCHAR)" if len(keys) > 1 else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{name}' AS table_name, CAST(r.{keys[0]} AS VARCHAR) AS key_1, {key_2} AS key_2, "
        f"CAST(r.id AS VARCHAR) AS source_id, 'CONFLICTING_DUPLICATE' AS issue "
        f"FROM {kept} r WHERE EXISTS (SELECT 1 FROM {bad} b WHERE {match})"
    )


CONFLICT_REPORT_SQL = _d.loaded_ctes(*[s.name for s in KEYED_TABLES]) + " UNION ALL ".join(
    _conflicts_sql(s.name) for s in KEYED_TABLES
)

DUPLICATE_DROP_COUNTS_SQL = _d.loaded_ctes(*[s.name for s in ALL_TABLES]) + (
    f", conflicts AS (SELECT table_name, count(*) AS n FROM ({' UNION ALL '.join(_conflicts_sql(s.name) for s in KEYED_TABLES)}) GROUP BY 1)\n"
    + " UNION ALL ".join(
        f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS source_rows, "
        + ("0" if s.name == "companies" else f"(SELECT count(*) FROM n_{s.name} WHERE company_id NOT IN (SELECT company_id FROM parents))")
        + " AS orphan_rows, "
        + ("(SELECT count(*) FROM n_companies)" if s.name == "companies" else f"(SELECT count(*) FROM l_{s.name})")
        + " AS kept_rows, (SELECT count(*) FROM " + s.name + ") - "
        + ("0" if s.name == "companies" else f"(SELECT count(*) FROM n_{s.name} WHERE company_id NOT IN (SELECT company_id FROM parents))")
        + " - " + ("(SELECT count(*) FROM n_companies)" if s.name == "companies" else f"(SELECT count(*) FROM l_{s.name})")
        + f" AS dropped_duplicate_rows, coalesce((SELECT n FROM conflicts WHERE table_name = '{s.name}'), 0) AS conflict_rows"
        for s in ALL_TABLES
    )
)


def _restatements_sql(name: str) -> str:
    spec = SPECS[name]
    raw = _d.raw_with_context(name)
    texts = ", ".join(f"{_d.missing(f'CAST({m} AS VARCHAR)')} AS {m}" for m in spec.text_measures)
    rows = (f"(SELECT {_d.company('id')} AS nid, n_company_id, n_year, source_file, source_row, {texts} FROM {raw} "
            "WHERE n_company_id IN (SELECT company_id FROM parents))")
    kept = (f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY n_company_id, n_year "
            "ORDER BY source_file, source_row) = 1)")
    parts = [
        f"SELECT '{name}' AS table_name, o.n_company_id AS company_id, o.n_year AS year, '{m}' AS column_name, "
        f"k.nid AS kept_id, k.{m} AS kept_value, o.nid AS other_id, o.{m} AS other_value "
        f"FROM {rows} o JOIN {kept} k ON o.n_company_id = k.n_company_id AND o.n_year = k.n_year "
        f"WHERE NOT (o.source_file = k.source_file AND o.source_row = k.source_row) AND o.{m} IS DISTINCT FROM k.{m}"
        for m in spec.text_measures
    ]
    return " UNION ALL ".join(parts)


RESTATEMENT_DIFFS_SQL = _d.loaded_ctes() + " UNION ALL ".join(_restatements_sql(s.name) for s in STATEMENTS)

PERIOD_PARSE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, "
    + (_d.company("id") if s.id_type == "string" else "coalesce(CAST(id AS VARCHAR), 'MISSING')")
    + f" AS id, {_d.company('company_id')} AS company_id, raw_year FROM "
    + _d.with_period(f"(SELECT id, company_id, CAST(year AS VARCHAR) AS raw_year FROM {s.name})", column="raw_year",
                     out="period")
    + " WHERE period = 'PARSE_ERROR'"
    for s in YEAR_TABLES
)


def _contract_sql(name: str) -> str:
    expected = "[" + ", ".join(f"'{c}'" for c in SPECS[name].column_names) + "]"
    missing = f"list_filter({expected}, lambda c: NOT list_contains(p.cols, c))"
    return (
        f"SELECT '{name}' AS table_name, {missing} AS missing_columns, len({missing}) = 0 AS ok FROM "
        "(SELECT coalesce(list(replace(lower(trim(column_name)), ' ', '_')), []) AS cols "
        f"FROM information_schema.columns WHERE table_name = '{name}') p"
    )


COLUMN_CONTRACT_CHECK_SQL = " UNION ALL ".join(_contract_sql(s.name) for s in ALL_TABLES)
