"""Orphans, keep-first, conflicts and the gate: hand-built cases and brute-force checks."""

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.operators.normalise import normalise_table
from ledgerlake.operators.reconcile import (
    conflict_rows,
    gate_counts,
    gate_keys,
    keep_first,
    key_groups,
    non_orphans,
    orphans,
    parent_ids,
)
from ledgerlake.plans.tables import SourceTables
from ledgerlake.tables import COMPANIES, PROFITANDLOSS, STOCK_PRICES


def test_orphans_keep_first_and_conflicts(spark):
    companies = normalise_table(
        spark.createDataFrame([("A", "a"), ("B", "b")], "id string, company_name string"), COMPANIES
    )
    raw = spark.createDataFrame(
        [("9", "A", "2024", "10", "f", 1), ("2", "a ", "2024", "10", "f", 2), ("3", "B", "2024", "5", "f", 3),
         ("4", "B", "2024", None, "f", 4), ("5", "Z", "2024", "1", "f", 5)],
        "id string, company_id string, year string, sales string, source_file string, source_row bigint",
    )
    rows = normalise_table(raw, PROFITANDLOSS)
    parents = parent_ids(companies)
    assert [r.id for r in orphans(rows, parents).collect()] == ["5"]
    clean = non_orphans(rows, parents)
    kept = keep_first(clean, PROFITANDLOSS.business_key)
    assert sorted(r.id for r in kept.collect()) == ["3", "9"]
    bad = conflict_rows(clean, PROFITANDLOSS.business_key)
    assert sorted(r.id for r in bad.collect()) == ["3", "4"]


def test_keep_first_matches_pandas(spark, odd):
    t = SourceTables(spark, odd)
    for name in ("profitandloss", "stock_prices", "peer_groups", "sectors"):
        spec = t.spec(name)
        rows = t.non_orphans(name)
        got = keep_first(rows, spec.business_key).toPandas()
        pdf = rows.toPandas()
        keys = list(spec.business_key)
        expected = (
            pdf.sort_values(["source_file", "source_row"], kind="stable")
            .drop_duplicates(subset=keys, keep="first")
        )
        def norm(df):
            return sorted(
                tuple("<null>" if pd.isna(v) else str(v) for v in r)
                for r in df[keys + ["source_file", "source_row"]].itertuples(index=False)
            )
        assert norm(got) == norm(expected), name


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = SourceTables(spark, odd)
    rows = t.non_orphans("stock_prices")
    a = keep_first(rows, STOCK_PRICES.business_key).select("id").orderBy("id").collect()
    b = keep_first(rows.repartition(7, "source_row"), STOCK_PRICES.business_key).select("id").orderBy("id").collect()
    assert a == b


def test_conflicts_by_brute_force(spark, odd):
    t = SourceTables(spark, odd)
    rows = t.non_orphans("profitandloss")
    keys = list(PROFITANDLOSS.business_key)
    got = sorted(r.source_row for r in conflict_rows(rows, keys).collect())
    pdf = rows.toPandas()
    content = [c for c in pdf.columns if c not in ("id", "source_file", "source_row")]
    sig = pdf[content].astype(object).where(pdf[content].notna(), "<null>").astype(str).agg("|".join, axis=1)
    pdf = pdf.assign(sig=sig, kk=pdf[keys].astype(object).where(pdf[keys].notna(), "<null>").astype(str).agg("|".join, axis=1))
    distinct = pdf.groupby("kk")["sig"].nunique()
    expected = sorted(pdf[pdf["kk"].map(distinct) > 1]["source_row"].tolist())
    assert got == expected


def test_gate_holds_numbers_only(spark):
    """Every key is in memory while it is counted, so it carries no names."""
    rows = spark.createDataFrame([(1, "TCS", None)], "id bigint, company_id string, date date")
    keys = gate_keys(rows, STOCK_PRICES, None, 2)
    assert {kind for _, kind in keys.dtypes} == {"int", "bigint"}
    assert [(r.part, r.null_cells) for r in keys.orderBy("part").collect()] == [(6, 1), (8, 0)]


def test_gate_counts(spark):
    rows = normalise_table(spark.createDataFrame(
        [("1", "TEST", "2024-03", "100", "f", 1), ("2", "TEST", "2024-03", "200", "f", 2)],
        "id string, company_id string, year string, sales string, source_file string, source_row bigint"),
        PROFITANDLOSS)
    parents = spark.createDataFrame([("TEST",)], "company_id string")
    g = gate_counts([(rows, PROFITANDLOSS)], parents).first()
    assert (g.unique_violations, g.passed, g.failed_check) == (2, False, "UNIQUE")
    none = spark.createDataFrame([], "company_id string")
    g = gate_counts([(rows.limit(1), PROFITANDLOSS)], none).first()
    assert (g.fk_violations, g.failed_check) == (1, "FOREIGN KEY")


def test_key_groups_hot_key_is_combined(spark):
    # one key holding most rows: the grouped plan aggregates partially before the shuffle
    df = spark.range(2000).select(
        F.when(F.col("id") < 1500, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("company_id"),
        F.lit("2024-03").alias("year"), F.col("id").cast("string").alias("id"),
        F.lit("f").alias("source_file"), F.col("id").alias("source_row"),
    )
    groups = key_groups(df, ["company_id", "year"])
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan
    hot = groups.where("company_id = 'HOT'").first()
    assert (hot.group_rows, hot.kept.id) == (1500, "0")
