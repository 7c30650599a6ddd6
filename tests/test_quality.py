"""Quality rules on small hand-built tables (with odd rows), plus suite laws on the odd tables."""

from pyspark.sql import functions as F

from ledgerlake.operators import quality as Q
from ledgerlake.operators.normalise import normalise_table
from ledgerlake.operators.reconcile import parent_ids
from ledgerlake.plans import quality as plans
from ledgerlake.plans.tables import SourceTables
from ledgerlake.storage import write_parquet
from ledgerlake.tables import BALANCESHEET, CASHFLOW, COMPANIES, PROFITANDLOSS


def frame(spark, spec, rows, columns):
    """Raw text table (every cell a string) normalised the way the suite reads it."""
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return normalise_table(raw, spec, keep_raw_measures=True)


def messages(df):
    return sorted((r.rule_id, r.company_id, r.year, r.column_name, r.message) for r in df.collect())


def test_primary_key_repeats_report_every_member(spark):
    df = frame(spark, PROFITANDLOSS, [("1", "TCS", "2024"), ("1", "TCS", "2023"), ("2", "TCS", "2022")],
               ["id", "company_id", "year"])
    out = Q.dq01_primary_key_uniqueness(df, PROFITANDLOSS)
    assert messages(out) == [
        ("DQ-01", "TCS", "2023-03", "id", "Duplicate primary key: 1"),
        ("DQ-01", "TCS", "2024-03", "id", "Duplicate primary key: 1"),
    ]


def test_primary_key_null_ids_count_as_equal_and_missing_column(spark):
    df = frame(spark, PROFITANDLOSS, [(None, "A", "2024"), ("", "B", "2024"), ("3", "C", "2024")],
               ["id", "company_id", "year"])
    assert Q.dq01_primary_key_uniqueness(df, PROFITANDLOSS).count() == 2
    no_id = frame(spark, PROFITANDLOSS, [("A", "2024")], ["company_id", "year"])
    [row] = Q.dq01_primary_key_uniqueness(no_id, PROFITANDLOSS).collect()
    assert row.message == "Required primary-key column 'id' is missing."


def test_company_year_repeats(spark):
    df = frame(spark, PROFITANDLOSS, [("1", "TCS", "Mar 2024"), ("2", " tcs", "FY24"), ("3", "INFY", "2024")],
               ["id", "company_id", "year"])
    out = Q.dq02_company_year_uniqueness(df, PROFITANDLOSS)
    assert [m[-1] for m in messages(out)] == ["Duplicate company/year combination: TCS / 2024-03"] * 2


def test_unknown_company(spark):
    companies = frame(spark, COMPANIES, [("TCS", "Tata")], ["id", "company_name"])
    df = frame(spark, PROFITANDLOSS, [("1", "TCS", "2024"), ("2", "UNKNOWN", "2024"), ("3", None, "2024")],
               ["id", "company_id", "year"])
    out = Q.dq03_foreign_key_integrity(df, PROFITANDLOSS, parent_ids(companies))
    assert [m[-1] for m in messages(out)] == ["Unknown company_id: MISSING", "Unknown company_id: UNKNOWN"]


def test_balance_sheet_tolerance_is_inclusive(spark):
    df = frame(spark, BALANCESHEET, [
        ("1", "A", "2024", "400", "350"), ("2", "A", "2023", "400", "396"), ("3", "A", "2022", "0", "7"),
        ("4", "A", "2021", "400", "396.5"), ("5", "A", "2020", None, "3"),
    ], ["id", "company_id", "year", "total_assets", "total_liabilities"])
    out = Q.apply_checks(df, Q.dq04_checks(df, BALANCESHEET))
    assert [m[-1] for m in messages(out)] == [
        "Balance-sheet difference is 1.00% (assets=400, liabilities=396).",
        "Balance-sheet difference is 12.50% (assets=400, liabilities=350).",
    ]


def test_margin_sales_tax_payout_and_eps_rules(spark):
    cols = ["id", "company_id", "year", "sales", "operating_profit", "opm_percentage", "tax_percentage",
            "dividend_payout", "net_profit", "eps"]
    df = frame(spark, PROFITANDLOSS, [
        ("1", "A", "2024", "800", "120", "9", "35", "15", "64", "-2"),
        ("2", "A", "2023", "800", "121", "14.125", "100.5", "100", "-64", "2"),
        ("3", "A", "2022", "-40", "2", "3", "-0.5", "100.25", "0", "-2"),
        ("4", "A", "2021", "0", "2", "3", "0", "-1", None, "2"),
        ("5", "A", "2020", "words", "2", "3", "100", "nil", "3", "2"),
    ], cols)
    got = messages(Q.apply_checks(df, Q.row_checks(df, PROFITANDLOSS)))
    rules = [(r, y) for r, _, y, _, _ in got]
    assert ("DQ-05", "2024-03") in rules and ("DQ-05", "2023-03") not in rules
    assert sorted(y for r, y in rules if r == "DQ-06") == ["2021-03", "2022-03"]
    assert sorted(y for r, y in rules if r == "DQ-08") == ["2022-03", "2023-03"]
    assert [y for r, y in rules if r == "DQ-09"] == ["2022-03"]
    dq11 = [m for r, _, _, _, m in got if r == "DQ-11"]
    assert sorted(dq11) == [
        "Negative net profit with positive EPS: net_profit=-64, eps=2.",
        "Positive net profit with negative EPS: net_profit=64, eps=-2.",
    ]
    assert [m for r, _, _, _, m in got if r == "DQ-16"] == [
        "Non-numeric value found in numeric column: nil",
        "Non-numeric value found in numeric column: words",
    ]
    opm = [m for r, _, _, _, m in got if r == "DQ-05"]
    assert sorted(opm) == [
        "OPM mismatch: calculated=-5.00%, source=3.00%.",
        "OPM mismatch: calculated=15.00%, source=9.00%.",
    ]


def test_net_cash_rule_skips_missing_operands(spark):
    cols = ["id", "company_id", "year", "operating_activity", "investing_activity", "financing_activity", "net_cash_flow"]
    df = frame(spark, CASHFLOW, [
        ("1", "A", "2024", "75", "-30", "-5", "75"), ("2", "A", "2023", "75", "-30", "-5", "40"),
        ("3", "A", "2022", "75", None, "-5", "1"),
    ], cols)
    assert [m[-1] for m in messages(Q.apply_checks(df, Q.dq07_checks(df, CASHFLOW)))] == [
        "Net cash mismatch: calculated=40, source=75."
    ]


def test_url_rules(spark):
    cols = ["id", "company_name", "website", "bse_profile"]
    df = frame(spark, COMPANIES, [
        ("A", "a", "https://shop.example/in", " https://x.example"), ("B", "b", "shop.example", "ftp://x"),
        ("C", "c", "HTTP://x", ""), ("D", "d", "   ", None),
    ], cols)
    dq10 = messages(Q.apply_checks(df, Q.dq10_checks(df, COMPANIES)))
    assert [(c, col, m) for _, c, _, col, m in dq10] == [
        ("B", "bse_profile", "Invalid URL: ftp://x"), ("B", "website", "Invalid URL: shop.example"),
        ("C", "website", "Invalid URL: HTTP://x"),
    ]
    dq12 = messages(Q.apply_checks(df, Q.dq12_checks(df, COMPANIES)))
    assert [(c, m) for _, c, _, _, m in dq12] == [
        ("A", "Invalid BSE profile:  https://x.example"), ("B", "Invalid BSE profile: ftp://x"),
    ]


def test_year_coverage_counts_ttm(spark):
    rows = [(str(i), "TCS", y) for i, y in enumerate(["2022", "2023", "2024"])]
    rows += [(str(10 + i), "INFY", y) for i, y in enumerate(["2021", "2022", "2023", "2024", "TTM"])]
    df = frame(spark, PROFITANDLOSS, rows, ["id", "company_id", "year"])
    out = Q.dq13_year_coverage(df, PROFITANDLOSS)
    assert [(c, m) for _, c, _, _, m in messages(out)] == [
        ("TCS", "Only 3 years of data available; minimum expected is 5.")
    ]


def test_exact_duplicates_include_id(spark):
    df = frame(spark, PROFITANDLOSS, [("1", "TCS", "2024"), ("1", "TCS", "2024"), ("2", "TCS", "2024")],
               ["id", "company_id", "year"])
    assert Q.dq14_duplicate_records(df, PROFITANDLOSS).count() == 2


def test_required_fields(spark):
    sales = ["5", "", None, "1,556", "-", "#REF!", "N/A"]
    df = frame(spark, PROFITANDLOSS, [(str(k), None, None, cell) for k, cell in enumerate(sales)], ["id", "company_id", "year", "sales"])
    out = Q.apply_checks(df, Q.dq15_checks(df, PROFITANDLOSS, Q.REQUIRED_FIELDS["profitandloss"]))
    assert [m[-1] for m in messages(out)] == ["Required value missing in sales."] * 3
    assert [m[-1] for m in messages(Q.apply_checks(df, Q.dq16_checks(df, PROFITANDLOSS)))] == [
        "Non-numeric value found in numeric column: #REF!", "Non-numeric value found in numeric column: -",
        "Non-numeric value found in numeric column: 1,556",
    ]
    missing = Q.dq15_missing_columns(spark, df.drop("sales"), PROFITANDLOSS, Q.REQUIRED_FIELDS["profitandloss"])
    assert [r.message for r in missing.collect()] == ["Required column missing: sales"]


def test_suite_finds_repeated_keys_and_copies_of_any_number(spark, tmp_path):
    columns = ["id", "company_id", "year", "sales"]
    rows = [("1", "TCS", "2024", "5")] * 3 + [("1", "TCS", "2023", "5"), ("2", "TCS", "2022", "5"), ("3", "TCS", "FY22", "6"), (None, "X", "2020", "1")]
    frames = {"profitandloss": frame(spark, PROFITANDLOSS, rows, columns), "companies": frame(spark, COMPANIES, [("TCS", "T")], ["id", "company_name"])}
    got = messages(Q.validate_all(frames, parent_ids(frames["companies"]), str(tmp_path / "failures")))
    count = lambda rule: sum(row[0] == rule for row in got)
    assert (count("DQ-01"), count("DQ-02"), count("DQ-03"), count("DQ-14")) == (4, 5, 1, 3)
    assert {row[-1] for row in got if row[0] == "DQ-01"} == {"Duplicate primary key: 1"}
    bare = {"profitandloss": frames["profitandloss"].drop("id", "sales")}
    assert {(r, m) for r, _, _, _, m in messages(Q.validate_all(bare, None, str(tmp_path / "bare"))) if "column" in m} == {
        ("DQ-01", "Required primary-key column 'id' is missing."), ("DQ-15", "Required column missing: id"), ("DQ-15", "Required column missing: sales"),
    }


def test_suite_scans_each_table_twice_and_skips_absent_ones(spark, odd, tmp_path):
    t = SourceTables(spark, odd)
    frames = {"stock_prices": t.validation("stock_prices")}
    plan = Q.repeated_keys(frames)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "close_price" not in plan
    for name in ("companies", "cashflow", "sectors"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    some = plans.validate_all(spark, str(tmp_path))
    assert {row.table_name for row in some.select("table_name").distinct().collect()} == {"cashflow", "sectors"}


def test_suite_is_the_union_of_single_rules(spark, odd):
    suite = plans.validate_all(spark, odd)
    by_rule = {r["rule_id"]: r["n"] for r in suite.groupBy("rule_id").agg(F.count("*").alias("n")).collect()}
    singles = {
        "DQ-01": plans.dq01_primary_key_uniqueness, "DQ-02": plans.dq02_company_year_uniqueness,
        "DQ-03": plans.dq03_foreign_key_integrity, "DQ-04": plans.dq04_balance_sheet_balance,
        "DQ-13": plans.dq13_year_coverage, "DQ-14": plans.dq14_duplicate_records,
        "DQ-15": plans.dq15_required_fields, "DQ-16": plans.dq16_numeric_validity,
    }
    for rule, fn in singles.items():
        assert by_rule.get(rule, 0) == fn(spark, odd).count(), rule
    summary = plans.failure_summary(spark, odd)
    assert summary.agg(F.sum("failures")).first()[0] == suite.count()


def test_few_repeated_keys_move_no_rows(spark, small, tmp_path):
    """The keys are sent to the rows; no task gathers the rows of several others."""
    t = SourceTables(spark, small)
    found = Q.candidate_failures(t.validation("cashflow"), CASHFLOW, None, 1.0)
    repeated = write_parquet(Q.repeated_keys({"cashflow": t.validation("cashflow")}).select("a", "b"), str(tmp_path / "keys"))
    plan = Q.actual_failures(found, repeated)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rows_without_a_repeated_key_are_left_out_before_any_join(spark):
    key = "CAST(IF(id < 0, NULL, named_struct('a', xxhash64(id), 'b', id)) AS STRUCT<a: BIGINT, b: BIGINT>) AS key"
    found = spark.range(-3, 500).selectExpr(key, "key AS content", "id AS failure")
    repeated = spark.createDataFrame([(7,), (9,)], "b long").selectExpr("xxhash64(b) AS a", "b")
    possible = Q.possible_failures(found, repeated)
    assert sorted(row.failure for row in possible.collect()) == [-3, -2, -1, 7, 9]
    assert sorted(row.failure for row in Q.actual_failures(possible, repeated).collect()) == [-3, -2, -1, 7, 9]


def test_few_companies_are_sent_to_the_rows(spark, tmp_path, monkeypatch):
    """No table is shuffled by company, where one company may have most of the rows."""
    plan_of = {}

    def noted(df, path):
        plan_of[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return write_parquet(df, path)

    monkeypatch.setattr(Q, "write_parquet", noted)
    frames = {
        "cashflow": frame(spark, CASHFLOW, [("1", "TCS", "2024"), ("2", "X", "2024")], ["id", "company_id", "year"]),
        "companies": frame(spark, COMPANIES, [("TCS", "T")], ["id", "company_name"]),
    }
    found = Q.validate_all(frames, parent_ids(frames["companies"]), str(tmp_path / "failures"))
    assert found.where("rule_id = 'DQ-03'").count() == 1
    assert "hashpartitioning(company_id" not in plan_of["possible"]
