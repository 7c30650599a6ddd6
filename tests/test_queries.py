"""Queries over the smallest and the odd tables: laws between queries and worked examples."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.ratios import compute_ratios
from ledgerlake.plans import analytics, load, prices, quality, reconciliation


def test_ratio_examples(spark):
    pnl = spark.createDataFrame(
        [("1", "A", "2024-03", 1000.0, 200.0, 150.0, 50.0, 100.0), ("2", "B", "2024-03", 1000.0, 200.0, 150.0, 0.0, 100.0)],
        "id string, company_id string, year string, sales double, operating_profit double, "
        "profit_before_tax double, interest double, net_profit double",
    )
    bs = spark.createDataFrame(
        [("1", "A", "2024-03", 100.0, 400.0, 300.0, 2000.0), ("2", "B", "2024-03", 100.0, None, 300.0, 2000.0),
         ("3", "C", "2024-03", 1.0, 1.0, 1.0, 1.0)],
        "id string, company_id string, year string, equity_capital double, reserves double, borrowings double, "
        "total_assets double",
    )
    got = {r.company_id: r for r in compute_ratios(pnl, bs).collect()}
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert a.current_ratio is None
    assert (a.debt_to_equity, a.return_on_equity, a.return_on_capital_employed, a.net_profit_margin,
            a.operating_profit_margin, a.interest_coverage_ratio, a.asset_turnover_ratio) == (0.6, 0.2, 0.25, 0.1, 0.2, 3.0, 0.5)
    assert (b.debt_to_equity, b.return_on_equity, b.return_on_capital_employed, b.interest_coverage_ratio) == (3.0, 1.0, 0.5, None)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coverage_laws(spark, which, request):
    root = request.getfixturevalue(which)
    companies = spark.read.parquet(f"{root}/companies.parquet").count()
    covered = prices.price_coverage(spark, root).count() + prices.companies_without_prices(spark, root).count()
    assert covered == companies
    matched = analytics.statement_alignment(spark, root).count()
    unmatched = analytics.unmatched_statement_periods(spark, root)
    t = analytics.SourceTables(spark, root)
    keys = t.loaded("profitandloss").count() + t.loaded("balancesheet").count()
    assert 2 * matched + unmatched.count() == keys


@pytest.mark.parametrize("which", ["small", "odd"])
def test_counts_balance(spark, which, request):
    root = request.getfixturevalue(which)
    for r in reconciliation.duplicate_drop_counts(spark, root).collect():
        assert r.source_rows == r.kept_rows + r.orphan_rows + r.dropped_duplicate_rows
        assert min(r.orphan_rows, r.kept_rows, r.dropped_duplicate_rows, r.conflict_rows) >= 0
    orphans = reconciliation.orphan_quarantine(spark, root)
    summary = reconciliation.orphan_ticker_summary(spark, root)
    assert (summary.agg(F.sum("rows")).first()[0] or 0) == orphans.count()


def test_top_k_and_latest(spark, small):
    top = analytics.top_net_profit(spark, small).collect()
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    values = [r.net_profit for r in top if r.net_profit is not None]
    assert values == sorted(values, reverse=True)
    assert all(r.year != "TTM" for r in top)
    latest = {r.company_id: r.latest_pnl_year for r in analytics.latest_pnl_period(spark, small).collect()}
    rows = analytics.SourceTables(spark, small).loaded("profitandloss").collect()
    for company, year in latest.items():
        mine = [r.year for r in rows if r.company_id == company]
        assert year == (max(mine) if mine else None)


def test_full_reload_publishes_and_stored_rows_have_parents(spark, small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    audit = {r.table_name: r for r in load.full_reload(spark, small, warehouse=warehouse).collect()}
    assert len(audit) == 12
    for r in audit.values():
        if r.status.startswith("REJECTED"):
            assert (r.loaded_rows, r.rejected_rows) == (0, r.source_rows)
    stored = {name: load.stored_table(spark, warehouse, name) for name in audit}
    assert reconciliation.integrity_scan_of(stored).count() == 0
    again = {r.table_name: r for r in load.full_reload(spark, small, warehouse=warehouse).collect()}
    assert {k: (v.loaded_rows, v.status) for k, v in again.items()} == {k: (v.loaded_rows, v.status) for k, v in audit.items()}


def test_ratio_refresh_keeps_old_rows_when_empty(spark, small, tmp_path):
    path = str(tmp_path / "computed_ratios")
    first = load.replace_computed_ratios(analytics.compute_ratios(spark, small), path)
    n = first.count()
    assert load.replace_computed_ratios(analytics.compute_ratios(spark, small).limit(0), path).count() == 0
    assert load.read_computed_ratios(spark, path).count() == n


def test_price_coverage_reads_two_columns(spark, small):
    plan = prices.price_coverage(spark, small)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and not any("close_price" in line.split("ReadSchema")[-1] for line in schemas)


def test_excluded_periods_are_filtered_before_grouping(spark, small):
    plan = analytics.loss_makers(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    grouping = plan.index("min_by")
    assert "TTM" in plan[grouping:]


def test_validation_report_csv(spark, small, tmp_path):
    report = str(tmp_path / "reports" / "failures.csv")
    failures = quality.validate_all(spark, small)
    landed = quality.save_validation_report(failures, report, str(tmp_path / "stage"))
    back = spark.read.option("header", True).option("escape", '"').csv(report)
    assert back.columns == list(quality.Q.FAILURE_COLUMNS)
    assert back.count() == landed.count() == failures.count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_price_gaps_by_brute_force(spark, which, request):
    import pandas as pd

    root = request.getfixturevalue(which)
    got = {r.company_id: r for r in prices.price_gaps(spark, root).collect()}
    series = prices.daily_price_series(spark, root).where(F.col("date").isNotNull()).toPandas()
    assert set(got) == set(series["company_id"])
    for company, days in series.groupby("company_id")["date"]:
        dates = pd.to_datetime(days)
        weekdays = pd.bdate_range(dates.min(), dates.max())
        quoted = set(dates[dates.dt.dayofweek < 5].dt.normalize())
        r = got[company]
        assert r.expected_weekdays == len(weekdays)
        assert r.quoted_weekdays == len(quoted)
        assert r.missing_weekdays == len(weekdays) - len(quoted)


def test_price_returns_by_brute_force(spark, odd):
    got = {(r.company_id, r.date): r for r in prices.price_returns(spark, odd).collect()}
    series = prices.daily_price_series(spark, odd).where("date IS NOT NULL AND close_price IS NOT NULL").collect()
    by_company = {}
    for r in series:
        by_company.setdefault(r.company_id, []).append(r)
    assert len(got) == len(series)
    for company, rows in by_company.items():
        rows.sort(key=lambda r: r.date)
        for prev, cur in zip([None] + rows[:-1], rows):
            g = got[(company, cur.date)]
            if prev is None:
                assert g.previous_date is None and g.daily_return is None
            else:
                assert g.previous_date == prev.date and g.gap_days == (cur.date - prev.date).days
                expected = None if prev.close_price == 0 else cur.close_price / prev.close_price - 1
                assert (g.daily_return is None and expected is None) or abs(g.daily_return - expected) < 1e-12


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approximate_queries_stay_within_their_error(spark, which, request):
    import math

    root = request.getfixturevalue(which)
    series = prices.daily_price_series(spark, root).collect()
    exact_days = {}
    for r in series:
        if r.date is not None:
            exact_days.setdefault(r.company_id, set()).add(r.date)
    approx = {r.company_id: r.approx_trading_days for r in prices.price_coverage_approx(spark, root).collect()}
    assert set(approx) == {r.company_id for r in series}
    for company, estimate in approx.items():
        exact = len(exact_days.get(company, ()))
        assert abs(estimate - exact) <= 0.05 * exact

    t = analytics.SourceTables(spark, root)
    latest = {}
    for r in t.loaded("financial_ratios").collect():
        if r.company_id not in latest or r.year > latest[r.company_id].year:
            latest[r.company_id] = r
    members = {}
    for s in t.loaded("sectors").collect():
        roe = latest.get(s.company_id)
        if roe is not None and roe.return_on_equity_pct is not None:
            members.setdefault(s.broad_sector, []).append(roe.return_on_equity_pct)
    got = {r.broad_sector: r for r in analytics.sector_roe_quantiles(spark, root).collect()}
    assert set(got) == set(members)
    for sector, values in members.items():
        values.sort()
        n = len(values)
        assert got[sector].companies == n
        for q, v in ((0.5, got[sector].median_roe), (0.9, got[sector].p90_roe)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
