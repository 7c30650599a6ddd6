"""Load jobs: constraint gate, full reload with audit, schema bootstrap,
computed-ratio refresh and incremental price-drop append.

Layout under the warehouse folder (``<base>/ledgerlake/warehouse`` by default,
see :mod:`ledgerlake.storage`)::

    runs/<run id>/stage/<table>        normalised rows with an orphan flag
    runs/<run id>/groups/<table>       one row per business key (kept row, conflict flag)
    runs/<run id>/tables/<table>       typed rows as loaded (empty when rejected)
    runs/<run id>/reports/orphans/<table>     quarantined rows
    runs/<run id>/reports/conflicts/<table>   rows of conflicting business keys
    runs/<run id>/audit, audit_csv     one audit row per table
    published/                         one row per published run (readers take the latest)

A run writes only into its own folder and is published last, by appending a
row to ``published``; an interrupted run is never visible and a rerun starts a
new folder, so reruns yield the same published tables.  Only one-row verdicts
and counts reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..operators.normalise import normalise_table
from ..operators.ratios import compute_ratios as ratios_from_statements
from ..operators.reconcile import (
    conflict_report,
    conflict_rows,
    flag_orphans,
    gate_counts,
    key_groups,
    keep_first,
    non_orphans,
    orphan_report,
    parent_ids,
)
from ..storage import base_folder, exists, new_run_folder, write_counted, write_csv_report, write_parquet
from ..tables import ALL_TABLES, COMPANIES, SPECS, STOCK_PRICES, TableSpec
from . import duckdb_sql
from .tables import SourceTables

AUDIT_SCHEMA = (
    "table_name string, source_rows bigint, loaded_rows bigint, rejected_rows bigint, conflict_rows bigint, "
    "status string"
)
LOADED = "LOADED"
LOADED_WITH_REJECTIONS = "LOADED_WITH_REJECTIONS"
REJECTED = "REJECTED: "


def default_warehouse(spark: SparkSession) -> str:
    return f"{base_folder(spark)}/ledgerlake/warehouse"


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared columns in declared order and types (lineage columns dropped)."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns if c in df.columns])


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def status_of(rejected: int, conflicts: int) -> str:
    return LOADED_WITH_REJECTIONS if rejected > 0 or conflicts > 0 else LOADED


# --------------------------------------------------------------------------- constraint gate


def constraint_gate(spark: SparkSession, root: str) -> DataFrame:
    """Key, required-value, uniqueness and parent checks of the rows about to be written, per table.

    Children are checked against the companies as they would be stored: when
    the companies table fails its own checks, no company id is stored.
    """
    t = SourceTables(spark, root)
    companies = t.loaded("companies")
    stored = parent_ids(companies)
    if not gate_counts([(companies, COMPANIES)], None).first()["passed"]:
        stored = stored.limit(0)
    return gate_counts([(t.loaded(s.name), s) for s in ALL_TABLES], stored)


# --------------------------------------------------------------------------- full reload


def _count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def _load_child(spark: SparkSession, t: SourceTables, spec: TableSpec, run: str, source_parents: DataFrame,
                stored_parents: DataFrame) -> tuple:
    """Stage, report, de-duplicate, gate and write one child table; returns its audit row."""
    staged, source = write_counted(flag_orphans(t.normalised(spec.name), source_parents), f"{run}/stage/{spec.name}",
                                   rows=F.count(F.lit(1)), orphans=F.count_if("is_orphan"))
    rows, conflicts = staged.where(~F.col("is_orphan")).drop("is_orphan"), 0
    orphan_report(staged.where("is_orphan"), spec).write.parquet(f"{run}/reports/orphans/{spec.name}")
    kept = rows
    if spec.business_key:
        groups, found = write_counted(key_groups(rows, spec.business_key), f"{run}/groups/{spec.name}",
                                      conflicts=F.sum(F.when(F.col("conflicting"), F.col("group_rows"))))
        kept, conflicts = groups.select("kept.*"), found["conflicts"]
        conflict_report(conflict_rows(rows, spec.business_key, groups), spec).write.parquet(
            f"{run}/reports/conflicts/{spec.name}"
        )
    gate = gate_counts([(kept, spec)], stored_parents).first()
    if gate["passed"]:
        _, loaded = write_counted(typed(kept, spec), f"{run}/tables/{spec.name}", rows=F.count(F.lit(1)))
        return (spec.name, source["rows"], loaded["rows"], source["orphans"], conflicts, status_of(source["orphans"], conflicts))
    empty_table(spark, spec).write.parquet(f"{run}/tables/{spec.name}")
    return (spec.name, source["rows"], 0, source["rows"], 0, REJECTED + gate["failed_check"])


def new_run(warehouse: str) -> tuple[str, str]:
    """Id and folder of a new run."""
    run_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    return run_id, f"{warehouse}/runs/{run_id}"


def full_reload(spark: SparkSession, root: str, warehouse: str | None = None, aliases=None,
                parallel_tables: int = 4, tables: Sequence[str] | None = None) -> DataFrame:
    """Reload all twelve tables (or companies and the named ``tables``) from scratch and return the audit, a row per table.

    Per table: normalise, flag orphans against the source companies, keep the
    first row per business key, report conflicts, run the constraint gate
    against the companies as stored, and write the typed table (empty when
    rejected).  Companies load first; the eleven child tables are independent
    and load as concurrent Spark jobs (``parallel_tables`` at a time).  The run
    is published after every table is processed.
    """
    warehouse = warehouse or default_warehouse(spark)
    run_id, run = new_run(warehouse)
    t = SourceTables(spark, root, aliases)

    # companies: normalised only, no quarantine or de-duplication
    companies, seen = write_counted(t.normalised("companies"), f"{run}/stage/companies", rows=F.count(F.lit(1)))
    source_parents = parent_ids(companies)
    gate_result = gate_counts([(companies, COMPANIES)], None).first()
    source_rows = seen["rows"]
    if gate_result["passed"]:
        typed(companies, COMPANIES).write.parquet(f"{run}/tables/companies")
        stored_parents = source_parents
        audit = [("companies", source_rows, source_rows, 0, 0, LOADED)]
    else:
        empty_table(spark, COMPANIES).write.parquet(f"{run}/tables/companies")
        stored_parents = source_parents.limit(0)
        audit = [("companies", source_rows, 0, source_rows, 0, REJECTED + gate_result["failed_check"])]

    children = [s for s in ALL_TABLES if s.name != "companies" and (tables is None or s.name in tables)]
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        audit += list(pool.map(lambda s: _load_child(spark, t, s, run, source_parents, stored_parents), children))

    audit_df = write_parquet(spark.createDataFrame(audit, AUDIT_SCHEMA), f"{run}/audit")
    write_csv_report(audit_df.coalesce(1), f"{run}/audit_csv")
    publish(spark, warehouse, run_id, run)
    return audit_df


def publish(spark: SparkSession, warehouse: str, run_id: str, run: str) -> None:
    """Make a finished run the current one (an append of one pointer row)."""
    when = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    pointer = spark.createDataFrame([(run_id, run, when)], "run_id string, path string, published_at timestamp_ntz")
    pointer.write.mode("append").parquet(f"{warehouse}/published")


def published_run(spark: SparkSession, warehouse: str) -> str | None:
    """Folder of the latest published run, or None when nothing was published."""
    if not exists(spark, f"{warehouse}/published"):
        return None
    latest = spark.read.parquet(f"{warehouse}/published").orderBy(F.desc("published_at"), F.desc("run_id")).first()
    return latest["path"] if latest else None


def stored_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    run = published_run(spark, warehouse)
    if run is None:
        raise FileNotFoundError(f"nothing published under {warehouse}")
    return spark.read.parquet(f"{run}/tables/{name}")


# --------------------------------------------------------------------------- schema bootstrap


def schema_bootstrap(spark: SparkSession, root: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Create an empty typed stored table for each dataset that has none; describe all twelve.

    Before the first load this publishes a run of empty tables, so readers of stored
    tables work from the start.  Reads no rows, and nothing from ``root``.
    """
    warehouse = warehouse or default_warehouse(spark)
    run, run_id = published_run(spark, warehouse), None
    if run is None:
        run_id, run = new_run(warehouse)
    rows = []
    for spec in ALL_TABLES:
        path = f"{run}/tables/{spec.name}"
        if not exists(spark, path):
            empty_table(spark, spec).write.mode("errorifexists").parquet(path)
        rows.append((spec.name, list(spec.column_names), [t for _, t in spec.columns], list(spec.business_key)))
    if run_id is not None:
        publish(spark, warehouse, run_id, run)
    return spark.createDataFrame(
        rows, "table_name string, columns array<string>, types array<string>, business_key array<string>"
    )


# --------------------------------------------------------------------------- computed ratios


def replace_computed_ratios(ratios: DataFrame, path: str) -> DataFrame:
    """Replace the computed-ratio table at ``path`` and return the new rows; an empty result leaves the stored rows.

    Each refresh lands its rows in a new version folder, and a non-empty
    version becomes current by appending one pointer row; nothing is
    overwritten or deleted, so an interrupted refresh leaves the current
    version intact.
    """
    spark = ratios.sparkSession
    version_id = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    landed = write_parquet(ratios, f"{path}/versions/{version_id}")
    if not landed.isEmpty():
        publish(spark, path, version_id, f"{path}/versions/{version_id}")
    return landed


def read_computed_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of the computed-ratio table at ``path``."""
    return spark.read.parquet(published_run(spark, path))


def refresh_ratios(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recompute ratios from the warehouse's stored statements and replace ``computed_ratios`` (vendor ratios untouched)."""
    pnl, bs = (stored_table(spark, warehouse, name) for name in ("profitandloss", "balancesheet"))
    return replace_computed_ratios(ratios_from_statements(pnl, bs), f"{warehouse}/computed_ratios")


def ratio_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the statements of ``root`` into a warehouse of their own and compute the ratios from what was stored."""
    warehouse = new_run_folder(spark, "ratio_refresh")
    full_reload(spark, root, warehouse, tables=("profitandloss", "balancesheet"))
    return refresh_ratios(spark, warehouse)


# --------------------------------------------------------------------------- price drops


PRICE_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def month_number(day: str = "date") -> Column:
    """The month of a day as a number such as 202407."""
    return F.year(day) * 100 + F.month(day)


def write_prices(prices: DataFrame, path: str) -> None:
    """Append quotes to the price table at ``path``, which has a folder for each month.

    Rows of a file are in the order of their ids, so that looking for ids skips the
    parts of a month that cannot hold them.
    """
    rows = typed(prices, STOCK_PRICES).withColumn("month", month_number())
    # Months of any size: small ones share a task, large ones are split.
    rows = rows.hint("rebalance", "month").sortWithinPartitions("month", "id")
    rows.write.mode("append").partitionBy("month").parquet(path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """The price table at ``path`` with the ``month`` of each row; it may be empty."""
    schema = StructType([*STOCK_PRICES.schema.fields, StructField("month", IntegerType())])
    return spark.read.schema(schema).parquet(path)


def stored_matches(prices: DataFrame, stored: DataFrame) -> tuple[int, int]:
    """How many of ``prices`` have an id, and how many a company and day, that the stored price table has already.

    Days are looked up in the months that ``prices`` touches.  Ids may stand in any
    month; of these only the ids between the lowest and the highest new one are read.
    """
    low, high = prices.agg(F.min("id"), F.max("id")).first()
    ids = stored.where(F.col("id").between(low, high)).select("id")
    months = [row.month for row in prices.select(month_number().alias("month")).distinct().collect()]
    days = stored.where(F.col("month").isin([month for month in months if month is not None])).select("company_id", "date")
    return _count_rows(prices.join(ids, "id", "left_semi")), _count_rows(prices.join(days, ["company_id", "date"], "left_semi"))


def append_price_drop(
    spark: SparkSession, drop_raw: DataFrame, companies: DataFrame, stored_path: str, aliases=None
) -> DataFrame:
    """Append one drop of raw quotes to a price table written by ``write_prices``, or reject the whole drop.

    The drop is normalised, orphans removed and the first row per (company, day)
    kept; it fails on a null, repeated or already stored id (PRIMARY KEY), a null
    company or date (NOT NULL), a repeated or already stored key (UNIQUE) or an
    unknown company (FOREIGN KEY).  Stored rows never change.
    """
    spec, folder = STOCK_PRICES, new_run_folder(spark, "price_drop")
    parents = parent_ids(companies)
    staged, source = write_counted(flag_orphans(normalise_table(drop_raw, spec, aliases), parents), f"{folder}/stage",
                                   rows=F.count(F.lit(1)), orphans=F.count_if("is_orphan"))
    clean = staged.where(~F.col("is_orphan")).drop("is_orphan")
    groups, found = write_counted(key_groups(clean, spec.business_key), f"{folder}/groups",
                                  rows=F.count(F.lit(1)), conflicts=F.sum(F.when(F.col("conflicting"), F.col("group_rows"))))
    kept = groups.select("kept.*")
    stored_ids, stored_days = stored_matches(kept, read_prices(spark, stored_path))
    gate = gate_counts([(kept, spec)], parents).first()
    counts = {
        "PRIMARY KEY": gate["pk_violations"] + stored_ids,
        "NOT NULL": gate["not_null_violations"],
        "UNIQUE": gate["unique_violations"] + stored_days,
        "FOREIGN KEY": gate["fk_violations"],
    }
    failed = next((name for name, n in counts.items() if n > 0), None)
    if failed is not None:
        row = ("stock_prices", source["rows"], 0, source["rows"], 0, REJECTED + failed)
    else:
        write_prices(kept, stored_path)
        status = status_of(source["orphans"], found["conflicts"])
        row = ("stock_prices", source["rows"], found["rows"], source["orphans"], found["conflicts"], status)
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def price_history_append(
    spark: SparkSession, root: str, cutoff: _dt.datetime = PRICE_CUTOFF, warehouse: str | None = None
) -> DataFrame:
    """Store quotes received before ``cutoff`` as a full reload keeps them, then append the later drop."""
    warehouse = warehouse or default_warehouse(spark)
    t = SourceTables(spark, root)
    raw = t.raw("stock_prices")
    before = raw.where(F.col("received_at") < F.lit(cutoff))
    after = raw.where(F.col("received_at") >= F.lit(cutoff))
    companies = t.normalised("companies")
    stored_path = f"{warehouse}/price_history/{uuid.uuid4().hex}/stock_prices"
    history = keep_first(non_orphans(normalise_table(before, STOCK_PRICES), parent_ids(companies)),
                         STOCK_PRICES.business_key)
    write_prices(history, stored_path)
    return append_price_drop(spark, after, companies, stored_path)


# --------------------------------------------------------------------------- DuckDB restatement


def _gate_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        rows = "n_companies" if spec.name == "companies" else f"l_{spec.name}"
        pk = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {rows} WHERE id IS NOT NULL GROUP BY id) "
              f"WHERE n > 1) + (SELECT count(*) FROM {rows} WHERE id IS NULL)")
        nn = " + ".join(f"(SELECT count(*) FROM {rows} WHERE {c} IS NULL)" for c in spec.required) or "0"
        if spec.business_key:
            keys = ", ".join(spec.business_key)
            uq = f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {rows} GROUP BY {keys}) WHERE n > 1)"
        else:
            uq = "0"
        fk = "0" if not spec.has_company else (
            f"(SELECT count(*) FROM {rows} WHERE company_id NOT IN (SELECT company_id FROM stored))"
        )
        parts.append(
            f"SELECT '{spec.name}' AS table_name, CAST({pk} AS BIGINT) AS pk_violations, "
            f"CAST({nn} AS BIGINT) AS not_null_violations, CAST({uq} AS BIGINT) AS unique_violations, "
            f"CAST({fk} AS BIGINT) AS fk_violations"
        )
    stored = (
        ", companies_ok AS (SELECT (SELECT count(*) FROM (SELECT id FROM n_companies GROUP BY id HAVING count(*) > 1)) = 0 "
        "AND (SELECT count(*) FROM n_companies WHERE company_name IS NULL) = 0 AS ok), "
        "stored AS (SELECT company_id FROM parents WHERE (SELECT ok FROM companies_ok))\n"
    )
    body = " UNION ALL ".join(parts)
    return duckdb_sql.loaded_ctes(*[s.name for s in ALL_TABLES]) + stored + (
        "SELECT *, pk_violations + not_null_violations + unique_violations + fk_violations = 0 AS passed, "
        "CASE WHEN pk_violations > 0 THEN 'PRIMARY KEY' WHEN not_null_violations > 0 THEN 'NOT NULL' "
        "WHEN unique_violations > 0 THEN 'UNIQUE' WHEN fk_violations > 0 THEN 'FOREIGN KEY' END AS failed_check "
        f"FROM ({body})"
    )


CONSTRAINT_GATE_SQL = _gate_sql()


def _list_sql(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]::VARCHAR[]"


SCHEMA_BOOTSTRAP_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, {_list_sql(s.column_names)} AS columns, "
    f"{_list_sql(t for _, t in s.columns)} AS types, {_list_sql(s.business_key)} AS business_key"
    for s in ALL_TABLES
)
