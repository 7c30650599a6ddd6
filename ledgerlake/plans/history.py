"""Panels and histories for analysts: figures per company and period, growth, restatements, price risk, loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.union import union_all
from ..sources.parquet import read_raw
from ..tables import STATEMENTS, TableSpec
from .duckdb_sql import loaded_ctes as _ctes
from .prices import daily_series
from .tables import SourceTables

PLAIN_PERIOD = "^[0-9]{4}-[0-9]{2}$"
#: Figures of the panel, by the table that holds them.
PANEL_FIGURES = {
    "profitandloss": ("sales", "net_profit", "eps"),
    "balancesheet": ("total_assets", "borrowings"),
    "cashflow": ("operating_activity",),
    "market_cap": ("market_cap_crore", "pe_ratio"),
    "financial_ratios": ("return_on_equity_pct",),
}


def company_period_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per company and plain fiscal period with figures of all tables, the sector and the month's last close.

    The tables have at most one loaded row per company and period, so their rows are
    stacked and brought together by one grouping instead of four outer joins.
    """
    t = SourceTables(spark, root)
    stacked = None
    for name, figures in PANEL_FIGURES.items():
        rows = t.loaded(name).where(F.col("year").rlike(PLAIN_PERIOD)).select("company_id", "year", *figures)
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    figures = [c for names in PANEL_FIGURES.values() for c in names]
    panel = stacked.groupBy("company_id", "year").agg(*[F.max(c).alias(c) for c in figures])
    closes = daily_series(t).where("date is not null and close_price is not null")
    closes = closes.groupBy("company_id", F.date_format("date", "yyyy-MM").alias("year")).agg(
        F.max("date").alias("price_date"), F.max_by("close_price", "date").alias("close_price")
    )
    sectors = t.loaded("sectors").select("company_id", "broad_sector")
    return panel.join(closes, ["company_id", "year"], "left").join(sectors, "company_id", "left").select(
        "company_id", "year", "broad_sector", *figures, "price_date", "close_price",
        F.try_divide("close_price", "eps").alias("price_to_earnings"),
    )


def _growth(now: str, base: str) -> Column:
    return F.when(F.col(base) > 0, F.col(now) / F.col(base) - 1)


def _compound_growth(now: str, base: str) -> Column:
    return F.when((F.col(base) > 0) & (F.col(now) >= 0), F.pow(F.col(now) / F.col(base), F.lit(1 / 3)) - 1)


def statement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of sales and net profit against the same month one and (compound, per year) three years earlier.

    Every row is also handed to the periods that it is the base of, so one grouping
    by company and period replaces two joins of the table with itself.
    """
    rows = SourceTables(spark, root).loaded("profitandloss").where(F.col("year").rlike(PLAIN_PERIOD))
    later = F.lpad((F.substring("year", 1, 4).cast("int") + F.col("age")).cast("string"), 4, "0")
    dealt = rows.select("company_id", "year", "sales", "net_profit", F.explode(F.array(*map(F.lit, (0, 1, 3)))).alias("age"))
    dealt = dealt.withColumn("year", F.concat(later, F.substring("year", 5, 3)))
    at = lambda c, age: F.max(F.when(F.col("age") == age, F.col(c))).alias(f"{c}_{age}")
    found = dealt.groupBy("company_id", "year").agg(
        F.min("age").alias("age"), *[at(c, age) for c in ("sales", "net_profit") for age in (0, 1, 3)]
    ).where("age = 0")
    return found.select(
        "company_id", "year",
        _growth("sales_0", "sales_1").alias("sales_growth"),
        _growth("net_profit_0", "net_profit_1").alias("net_profit_growth"),
        _compound_growth("sales_0", "sales_3").alias("sales_cagr_3y"),
        _compound_growth("net_profit_0", "net_profit_3").alias("net_profit_cagr_3y"),
    )


def figure_versions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions of every figure of one statement table: a new one starts where the value differs from the last delivery."""
    deliveries = Window.partitionBy("company_id", "year").orderBy("source_file", "source_row")
    now = F.struct(*spec.text_measures)
    rows = rows.select("company_id", "year", "source_file", "source_row", now.alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(deliveries))
    figures = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("column_name"), F.col(f"now.{m}").alias("value"),
            (F.col("before").isNull() | ~F.col(f"now.{m}").eqNullSafe(F.col(f"before.{m}"))).alias("fresh"),
        )
        for m in spec.text_measures
    ]))
    fresh = rows.select("company_id", "year", "source_file", "source_row", figures.alias("f")).where("f.fresh")
    fresh = fresh.select("company_id", "year", "source_file", "source_row", "f.column_name", "f.value")
    versions = Window.partitionBy("company_id", "year", "column_name").orderBy("source_file", "source_row")
    return fresh.select(
        F.lit(spec.name).alias("table_name"), "company_id", "year", "column_name",
        F.row_number().over(versions).alias("version"), "value",
        F.col("source_file").alias("known_from"), F.lead("source_file").over(versions).alias("known_until"),
    )


def statement_figure_history(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a statement figure has had, with the files between which it was the current one."""
    t = SourceTables(spark, root)
    return union_all([figure_versions(t.non_orphans(s.name).where("year != 'PARSE_ERROR'"), s) for s in STATEMENTS])


def market_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per company: number of daily returns, their volatility, beta against the mean of all companies, deepest fall.

    Windows run over the daily series, so a company has one row per day in them
    however often it is quoted.
    """
    days = daily_series(SourceTables(spark, root)).where("date is not null and close_price > 0 and not isnan(close_price)")
    by_day = Window.partitionBy("company_id").orderBy("date")
    days = days.select(
        "company_id", "date",
        (F.col("close_price") / F.lag("close_price").over(by_day) - 1).alias("own"),
        (1 - F.col("close_price") / F.max("close_price").over(by_day)).alias("fall"),
    )
    market = days.where("own is not null").groupBy("date").agg(F.avg("own").alias("market"))
    paired = days.join(market, "date", "left").withColumn("market", F.when(F.col("own").isNotNull(), F.col("market")))
    return paired.groupBy("company_id").agg(
        F.count("own").alias("return_days"),
        F.stddev_samp("own").alias("volatility"),
        F.try_divide(F.covar_samp("own", "market"), F.var_samp("market")).alias("beta"),
        F.max("fall").alias("max_drawdown"),
    )


def load_audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of published reloads, each with the same table's load published before it and the change in counts.

    Loads are put in order month by month; the first of a month follows the last
    one of the month before, so no task sorts a table's whole history.
    """
    rows = read_raw(spark, root, "load_audits").where("published_at is not null").dropDuplicates(["run_id", "table_name"])
    load = F.struct("published_at", "run_id", "source_rows", "loaded_rows")
    rows = rows.withColumns({"month": F.trunc("published_at", "month"), "load": load})
    ends = rows.groupBy("table_name", "month").agg(F.max("load").alias("last"))
    ends = ends.select(
        "table_name", "month", F.lag("last").over(Window.partitionBy("table_name").orderBy("month")).alias("month_before")
    )
    rows = rows.withColumn("before", F.lag("load").over(Window.partitionBy("table_name", "month").orderBy("published_at", "run_id")))
    # An unknown table name is a name of its own.
    same = rows["table_name"].eqNullSafe(ends["table_name"]) & (rows["month"] == ends["month"])
    found = rows.join(ends, same).select(rows["*"], F.coalesce("before", "month_before").alias("previous"))
    return found.select(
        "run_id", "table_name", "published_at", "source_rows", "loaded_rows", "rejected_rows", "conflict_rows", "status",
        F.col("previous.run_id").alias("previous_run_id"),
        (F.col("source_rows") - F.col("previous.source_rows")).alias("source_rows_change"),
        (F.col("loaded_rows") - F.col("previous.loaded_rows")).alias("loaded_rows_change"),
    )


# --------------------------------------------------------------------------- DuckDB restatement

_PLAIN = "regexp_full_match(year, '[0-9]{4}-[0-9]{2}')"

COMPANY_PERIOD_PANEL_SQL = _ctes(*PANEL_FIGURES, "sectors", "stock_prices") + f"""
, keys AS ({" UNION ".join(f"SELECT company_id, year FROM l_{name} WHERE {_PLAIN}" for name in PANEL_FIGURES)})
, closes AS (
  SELECT company_id, date, close_price, strftime(date, '%Y-%m') AS year FROM l_stock_prices
  WHERE date IS NOT NULL AND close_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id, strftime(date, '%Y-%m') ORDER BY date DESC) = 1)
SELECT k.company_id, k.year, s.broad_sector, p.sales, p.net_profit, p.eps, b.total_assets, b.borrowings,
       c.operating_activity, m.market_cap_crore, m.pe_ratio, r.return_on_equity_pct, d.date AS price_date, d.close_price,
       d.close_price / nullif(p.eps, 0) AS price_to_earnings
FROM keys k
LEFT JOIN l_profitandloss p USING (company_id, year)
LEFT JOIN l_balancesheet b USING (company_id, year)
LEFT JOIN l_cashflow c USING (company_id, year)
LEFT JOIN l_market_cap m USING (company_id, year)
LEFT JOIN l_financial_ratios r USING (company_id, year)
LEFT JOIN closes d USING (company_id, year)
LEFT JOIN l_sectors s USING (company_id)
"""

STATEMENT_GROWTH_SQL = _ctes("profitandloss") + f"""
, dated AS (SELECT *, CAST(substr(year, 1, 4) AS INTEGER) AS y, substr(year, 6) AS m FROM l_profitandloss WHERE {_PLAIN})
SELECT a.company_id, a.year,
       CASE WHEN b.sales > 0 THEN a.sales / b.sales - 1 END AS sales_growth,
       CASE WHEN b.net_profit > 0 THEN a.net_profit / b.net_profit - 1 END AS net_profit_growth,
       CASE WHEN c.sales > 0 AND a.sales >= 0 THEN pow(a.sales / c.sales, 1.0 / 3) - 1 END AS sales_cagr_3y,
       CASE WHEN c.net_profit > 0 AND a.net_profit >= 0 THEN pow(a.net_profit / c.net_profit, 1.0 / 3) - 1 END
         AS net_profit_cagr_3y
FROM dated a
LEFT JOIN dated b ON b.company_id = a.company_id AND b.m = a.m AND b.y = a.y - 1
LEFT JOIN dated c ON c.company_id = a.company_id AND c.m = a.m AND c.y = a.y - 3
"""

STATEMENT_FIGURE_HISTORY_SQL = _ctes(*[s.name for s in STATEMENTS]) + ", cells AS (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{s.name}' AS table_name, company_id, year, '{m}' AS column_name, {m} AS value, source_file, source_row "
    f"FROM n_{s.name} WHERE company_id IN (SELECT company_id FROM parents) AND year <> 'PARSE_ERROR'"
    for s in STATEMENTS for m in s.text_measures
) + """)
, marked AS (
  SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS fresh FROM cells
  WINDOW w AS (PARTITION BY table_name, company_id, year, column_name ORDER BY source_file, source_row))
SELECT table_name, company_id, year, column_name, row_number() OVER w AS version, value, source_file AS known_from,
       lead(source_file) OVER w AS known_until
FROM marked WHERE fresh
WINDOW w AS (PARTITION BY table_name, company_id, year, column_name ORDER BY source_file, source_row)
"""

MARKET_RISK_PROFILE_SQL = _ctes("stock_prices") + """
, days AS (
  SELECT company_id, date, close_price / lag(close_price) OVER w - 1 AS own,
         1 - close_price / max(close_price) OVER w AS fall
  FROM l_stock_prices WHERE date IS NOT NULL AND close_price > 0
  WINDOW w AS (PARTITION BY company_id ORDER BY date))
, market AS (SELECT date, avg(own) AS market FROM days WHERE own IS NOT NULL GROUP BY date)
SELECT company_id, count(own) AS return_days, stddev_samp(own) AS volatility,
       CASE WHEN count(own) > 1 THEN
         covar_samp(own, market) / nullif(var_samp(market) FILTER (WHERE own IS NOT NULL), 0) END AS beta,
       max(fall) AS max_drawdown
FROM days LEFT JOIN market USING (date) GROUP BY company_id
"""

LOAD_AUDIT_HISTORY_SQL = """
WITH published AS (SELECT DISTINCT * FROM load_audits WHERE published_at IS NOT NULL)
SELECT run_id, table_name, published_at, source_rows, loaded_rows, rejected_rows, conflict_rows, status,
       lag(run_id) OVER w AS previous_run_id, source_rows - lag(source_rows) OVER w AS source_rows_change,
       loaded_rows - lag(loaded_rows) OVER w AS loaded_rows_change
FROM published WINDOW w AS (PARTITION BY table_name ORDER BY published_at, run_id)
"""
