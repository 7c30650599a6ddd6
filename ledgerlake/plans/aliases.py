"""Unknown tickers and the listed companies that they may stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MISSING, PARSE_ERROR, ticker
from ..operators.union import union_all
from ..tables import CHILD_TABLES, STATEMENTS
from . import duckdb_sql
from .tables import SourceTables


def spellings(tickers: DataFrame, name: str) -> DataFrame:
    """Each ticker with itself and with every text that leaves out one of its characters.

    Two tickers that are one edit apart share such a spelling, so they meet in a plain join.
    """
    shorter = F.expr(f"transform(sequence(1, length({name})), i -> concat(left({name}, i - 1), substring({name}, i + 1)))")
    return tickers.select("*", F.explode(F.array_distinct(F.array_append(shorter, F.col(name)))).alias("spelling"))


def one_edit_apart(a: str, b: str) -> Column:
    """One character inserted, removed or replaced, or two neighbouring ones swapped."""
    swapped = f"concat(left({a}, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2))"
    swap = f"length({a}) = length({b}) AND length({a}) > 1 AND exists(sequence(1, length({a}) - 1), i -> {swapped} = {b})"
    return F.expr(f"{a} != {b} AND (levenshtein({a}, {b}) = 1 OR ({swap}))")


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every unknown ticker the listed ones that are one edit apart, with evidence, to extend the alias table.

    An alias mostly fills gaps: ``new_periods`` counts the statements that the listed
    company lacks, ``shared_periods`` those that it has too.  Known aliases are found again.
    """
    t = SourceTables(spark, root, aliases={})
    listed = t.parents()
    seen = union_all([t.raw(spec.name).select(ticker("company_id").alias("unknown_ticker")) for spec in CHILD_TABLES])
    unknown = seen.where(F.col("unknown_ticker") != MISSING).groupBy("unknown_ticker").agg(F.count(F.lit(1)).alias("rows"))
    unknown = unknown.join(listed, unknown["unknown_ticker"] == listed["company_id"], "left_anti")
    pairs = spellings(unknown, "unknown_ticker").join(spellings(listed, "company_id"), "spelling").drop("spelling").distinct()
    pairs = pairs.where(one_edit_apart("unknown_ticker", "company_id"))
    periods = union_all([t.normalised(s.name).select("company_id", F.lit(s.name).alias("table_name"), "year") for s in STATEMENTS])
    periods = periods.where(F.col("year") != PARSE_ERROR).distinct()
    own = periods.withColumnRenamed("company_id", "unknown_ticker")
    both = pairs.join(own, "unknown_ticker", "left").join(periods.withColumn("shared", F.lit(True)), ["company_id", "table_name", "year"], "left")
    return both.groupBy("unknown_ticker", "company_id", "rows").agg(
        F.count_if(F.col("year").isNotNull() & F.col("shared").isNull()).alias("new_periods"), F.count_if("shared").alias("shared_periods")
    )


def _suggestions_sql() -> str:
    d = duckdb_sql
    seen = " UNION ALL ".join(f"SELECT {d.ticker('company_id')} AS ticker FROM {s.name}" for s in CHILD_TABLES)
    periods = " UNION ".join(
        f"SELECT ticker, '{s.name}' AS t, n_year FROM " + d.with_period(f"(SELECT *, {d.ticker('company_id')} AS ticker FROM {s.name})", column="year", out="n_year")
        for s in STATEMENTS
    )
    return (
        f"WITH seen AS ({seen}), listed AS (SELECT DISTINCT {d.ticker('id')} AS ticker FROM companies), periods AS ("
        f"SELECT * FROM ({periods}) WHERE n_year <> 'PARSE_ERROR'), unknown AS ("
        "SELECT ticker, count(*) AS n FROM seen WHERE ticker <> 'MISSING' AND ticker NOT IN (SELECT ticker FROM listed) GROUP BY ticker) "
        "SELECT u.ticker AS unknown_ticker, l.ticker AS company_id, u.n AS rows, "
        "count(*) FILTER (p.ticker IS NOT NULL AND q.ticker IS NULL) AS new_periods, count(q.ticker) AS shared_periods "
        "FROM unknown u JOIN listed l ON l.ticker <> 'MISSING' AND damerau_levenshtein(u.ticker, l.ticker) = 1 "
        "LEFT JOIN periods p ON p.ticker = u.ticker LEFT JOIN periods q ON q.ticker = l.ticker AND q.t = p.t AND q.n_year = p.n_year "
        "GROUP BY ALL"
    )


ALIAS_SUGGESTIONS_SQL = _suggestions_sql()
