"""Daily price series and price coverage reports.

The raw feed is the largest table and one company is quoted many times a day.
The daily series keeps the first delivery per (company, day) with a grouped
``min_by`` over source order, which combines a hot company's quotes map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import company_key, price_date
from ..operators.reconcile import INVALID_FOREIGN_KEY
from ..storage import new_run_folder, write_parquet
from .duckdb_sql import company as _company, loaded_ctes as _ctes, quote_date as _quote_date
from .tables import SourceTables

SERIES_COLUMNS = (
    "company_id", "date", "id", "open_price", "high_price", "low_price", "close_price", "volume", "adjusted_close",
)
INVALID_DATE = "INVALID_DATE"


def daily_series(t: SourceTables) -> DataFrame:
    return t.loaded("stock_prices", *SERIES_COLUMNS)


def daily_price_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed company and trading day: the first delivery in source order."""
    return daily_series(SourceTables(spark, root))


def price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per company with prices: number of daily rows and the first and last dated day."""
    t = SourceTables(spark, root)
    per_company = daily_series(t).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("price_records"),
        F.min("date").alias("first_price_date"),
        F.max("date").alias("last_price_date"),
    )
    names = t.normalised("companies").select(F.col("id").alias("company_id"), "company_name")
    return (
        names.join(per_company, "company_id")
        .select("company_id", "company_name", "price_records", "first_price_date", "last_price_date")
        .orderBy(F.desc("price_records"), "company_id")
    )


def price_coverage_approx(spark: SparkSession, root: str, relative_sd: float = 0.01) -> DataFrame:
    """Per company with prices: HyperLogLog estimate of distinct dated trading days."""
    t = SourceTables(spark, root)
    return daily_series(t).groupBy("company_id").agg(
        F.approx_count_distinct("date", relative_sd).cast("double").alias("approx_trading_days")
    )


def companies_without_prices(spark: SparkSession, root: str) -> DataFrame:
    """Companies rows whose normalised id has no row in the daily series."""
    t = SourceTables(spark, root)
    names = t.normalised("companies").select(F.col("id").alias("company_id"), "company_name")
    return names.join(daily_series(t).select("company_id"), "company_id", "left_anti")


def unloadable_price_rows(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Raw price rows that cannot enter the daily series (orphans, then unparseable dates); written as a report."""
    t = SourceTables(spark, root)
    raw = t.raw("stock_prices")
    types = {f.name: f.dataType for f in raw.schema.fields}
    marked = raw.select(
        F.col("id"),
        F.col("company_id").cast("string").alias("raw_company_id"),
        F.col("date").cast("string").alias("raw_date"),
        company_key("company_id").alias("company_id"),
        price_date("date", types.get("date")).isNull().alias("bad_date"),
    )
    parents = t.parents().withColumn("__listed", F.lit(True))
    flagged = marked.join(parents, "company_id", "left")
    reason = F.when(F.col("__listed").isNull(), F.lit(INVALID_FOREIGN_KEY)).when(F.col("bad_date"), F.lit(INVALID_DATE))
    rows = flagged.select("id", "raw_company_id", "raw_date", reason.alias("reason")).where(F.col("reason").isNotNull())
    report_path = report_path or f"{new_run_folder(spark, 'unloadable_price_rows')}/report"
    return write_parquet(rows, report_path)


def normalise_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw quote-date text with its calendar date."""
    raw = SourceTables(spark, root).raw("stock_prices")
    types = {f.name: f.dataType for f in raw.schema.fields}
    distinct = raw.select(F.col("date").alias("raw_date")).distinct()
    return distinct.select(
        F.col("raw_date").cast("string").alias("raw_date"), price_date("raw_date", types.get("date")).alias("date")
    )


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per company with dated quotes: weekdays between its first and last quote that have no quote.

    One aggregate per company (partial aggregation, no per-day calendar is
    generated): weekdays in the span come from date arithmetic (five per full
    week plus the weekdays among the remaining one to six days).
    """
    t = SourceTables(spark, root)
    dated = daily_series(t).where(F.col("date").isNotNull())
    per_company = dated.groupBy("company_id").agg(
        F.min("date").alias("first_price_date"),
        F.max("date").alias("last_price_date"),
        F.count_distinct(F.when(~F.dayofweek("date").isin(1, 7), F.col("date"))).alias("quoted_weekdays"),
    )
    span = F.datediff("last_price_date", "first_price_date") + 1
    start = (F.dayofweek("first_price_date") + 5) % 7  # Monday 0 ... Sunday 6
    rest = span % 7
    rest_weekdays = F.expr(
        "CASE WHEN __rest = 0 THEN 0 ELSE size(filter(sequence(0, __rest - 1), k -> (__start + k) % 7 < 5)) END"
    )
    expected = (
        per_company.withColumn("__rest", rest).withColumn("__start", start)
        .withColumn("expected_weekdays", (F.floor(span / 7) * 5 + rest_weekdays).cast("bigint"))
    )
    return expected.select(
        "company_id", "first_price_date", "last_price_date", "quoted_weekdays", "expected_weekdays",
        (F.col("expected_weekdays") - F.col("quoted_weekdays")).alias("missing_weekdays"),
    )


def price_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of each quoted day against the company's previous quoted day.

    Built on the daily series (one row per company and day, dated rows with a
    close only).  The ordered window is partitioned by company over that series,
    so a partition holds at most one row per calendar day of the company's
    history, however many raw quotes the company has.  ``gap_days`` shows the
    calendar distance to the previous quote, so missing days stay visible.
    """
    days = daily_series(SourceTables(spark, root)).where(
        F.col("date").isNotNull() & F.col("close_price").isNotNull()
    ).select("company_id", "date", "close_price")
    by_company = Window.partitionBy("company_id").orderBy("date")
    previous = days.select(
        "*",
        F.lag("date").over(by_company).alias("previous_date"),
        F.lag("close_price").over(by_company).alias("previous_close"),
    )
    return previous.select(
        "company_id", "date", "close_price", "previous_date", "previous_close",
        (F.try_divide(F.col("close_price"), F.col("previous_close")) - 1).alias("daily_return"),
        F.datediff("date", "previous_date").alias("gap_days"),
    )


# --------------------------------------------------------------------------- DuckDB restatement

DAILY_PRICE_SERIES_SQL = _ctes("stock_prices") + """
SELECT company_id, date, id, open_price, high_price, low_price, close_price, volume, adjusted_close FROM l_stock_prices
"""

PRICE_COVERAGE_SQL = _ctes("stock_prices") + """
SELECT c.id AS company_id, c.company_name, count(*) AS price_records, min(p.date) AS first_price_date,
       max(p.date) AS last_price_date
FROM n_companies c JOIN l_stock_prices p ON p.company_id = c.id
GROUP BY c.id, c.company_name
"""

COMPANIES_WITHOUT_PRICES_SQL = _ctes("stock_prices") + """
SELECT c.id AS company_id, c.company_name FROM n_companies c
WHERE NOT EXISTS (SELECT 1 FROM l_stock_prices p WHERE p.company_id = c.id)
"""

NORMALISE_DATES_SQL = f"""
SELECT raw_date, {_quote_date("raw_date")} AS date FROM (SELECT DISTINCT CAST(date AS VARCHAR) AS raw_date FROM stock_prices)
"""

UNLOADABLE_PRICE_ROWS_SQL = _ctes() + f"""
SELECT id, CAST(company_id AS VARCHAR) AS raw_company_id, CAST(date AS VARCHAR) AS raw_date,
       CASE WHEN {_company("company_id")} NOT IN (SELECT company_id FROM parents) THEN 'INVALID_FOREIGN_KEY'
            ELSE 'INVALID_DATE' END AS reason
FROM stock_prices
WHERE {_company("company_id")} NOT IN (SELECT company_id FROM parents) OR {_quote_date("date")} IS NULL
"""

PRICE_GAPS_SQL = _ctes("stock_prices") + """
, spans AS (
  SELECT company_id, min(date) AS first_price_date, max(date) AS last_price_date,
         count(DISTINCT date) FILTER (WHERE dayofweek(date) NOT IN (0, 6)) AS quoted_weekdays
  FROM l_stock_prices WHERE date IS NOT NULL GROUP BY company_id)
SELECT s.company_id, s.first_price_date, s.last_price_date, s.quoted_weekdays, c.expected_weekdays,
       c.expected_weekdays - s.quoted_weekdays AS missing_weekdays
FROM spans s, LATERAL (
  SELECT count(*) AS expected_weekdays
  FROM range(CAST(s.first_price_date AS TIMESTAMP), CAST(s.last_price_date AS TIMESTAMP) + INTERVAL 1 DAY,
             INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) NOT IN (0, 6)) c
"""

PRICE_RETURNS_SQL = _ctes("stock_prices") + """
SELECT company_id, date, close_price,
       lag(date) OVER w AS previous_date, lag(close_price) OVER w AS previous_close,
       close_price / nullif(lag(close_price) OVER w, 0) - 1 AS daily_return,
       CAST(date - lag(date) OVER w AS INTEGER) AS gap_days
FROM l_stock_prices WHERE date IS NOT NULL AND close_price IS NOT NULL
WINDOW w AS (PARTITION BY company_id ORDER BY date)
"""
