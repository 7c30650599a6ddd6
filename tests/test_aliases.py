"""Aliases from a table, and suggestions for it."""

from ledgerlake.operators.normalise import normalise_table
from ledgerlake.plans.aliases import alias_suggestions, one_edit_apart
from ledgerlake.tables import COMPANIES, PROFITANDLOSS


def test_ten_thousand_aliases_resolve_by_one_join(spark):
    aliases = spark.range(10_000).selectExpr("concat(' old', id) AS alias", "concat('New', id, ' ') AS company_id")
    aliases = aliases.unionByName(spark.createDataFrame([("OLD7", "ZZZ"), (None, "X"), ("OLD8", None)], "alias string, company_id string"))
    rows = [("1", "Old7 "), ("2", "OLD9999"), ("3", "TCS"), ("4", None), ("4", "old8")]
    found = normalise_table(spark.createDataFrame(rows, "id string, company_id string"), PROFITANDLOSS, aliases)
    assert sorted((r.id, r.company_id) for r in found.collect()) == [("1", "NEW7"), ("2", "NEW9999"), ("3", "TCS"), ("4", "MISSING"), ("4", "NEW8")]
    company = normalise_table(spark.createDataFrame([("old3", "a")], "id string, company_name string"), COMPANIES, aliases)
    assert [r.id for r in company.collect()] == ["NEW3"]


def test_edits(spark):
    cases = {("AGTL", "ATGL"): True, ("ABC", "ABCD"): True, ("ABCD", "BCD"): True, ("ABC", "ABX"): True, ("AB", "AB"): False, ("ABC", "CBA"): False,
             ("ABCD", "BADC"): False, ("A", "B"): True, ("AAB", "ABA"): True}
    pairs = spark.createDataFrame(list(cases), "a string, b string").withColumn("near", one_edit_apart("a", "b"))
    assert {(r.a, r.b): r.near for r in pairs.collect()} == cases


def test_suggestions_weigh_gaps_against_shared_periods(spark, tmp_path):
    tables = {name: [] for name in ("balancesheet", "cashflow", "analysis", "annual_reports", "prosandcons", "sectors", "stock_prices", "market_cap", "financial_ratios", "peer_groups")}
    tables["profitandloss"] = [(" atgl", "2022"), ("ATGL", "FY23"), ("agtl", "Mar 2023"), ("AGTL", "2023"), ("AGTL", "2024"), ("AGTL", "junk"), ("FAR", "2024"), (None, "2024")]
    for name, rows in tables.items():
        spark.createDataFrame([("1", *row) for row in rows], "id string, company_id string, year string").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("ATGL", "a"), ("TCS", "t")], "id string, company_name string").write.parquet(f"{tmp_path}/companies.parquet")
    assert [tuple(r) for r in alias_suggestions(spark, str(tmp_path)).collect()] == [("AGTL", "ATGL", 4, 1, 1)]
