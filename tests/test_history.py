"""Growth, figure versions and load history on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt

import pytest

from ledgerlake.plans import history
from ledgerlake.tables import PNL_MEASURES, PROFITANDLOSS


def _statements(spark, folder, rows):
    """Profit-and-loss rows of (company, period, sales), one file each, and the companies AAA and BBB."""
    spark.createDataFrame([("AAA", "a"), ("BBB", "b")], "id string, company_name string").write.parquet(f"{folder}/companies.parquet")
    cells = [m for m in PNL_MEASURES]
    schema = "id string, company_id string, year string, " + ", ".join(f"{m} string" for m in cells)
    found = [(str(k), c, y, *[sales if m == "sales" else None for m in cells], f"f{k}", 1) for k, (c, y, sales) in enumerate(rows)]
    table = spark.createDataFrame(found, schema + ", source_file string, source_row bigint")
    table.write.parquet(f"{folder}/profitandloss.parquet")
    return table


def test_growth_needs_a_positive_base_of_the_same_month(spark, tmp_path):
    _statements(spark, tmp_path, [
        ("AAA", "Mar 2020", "200"), ("AAA", "Mar 2021", "250"), ("AAA", "Mar 2023", "1600"), ("AAA", "TTM", "9"),
        ("BBB", "2020-03", "0"), ("BBB", "2021-03", "5"), ("BBB", "2021-12", "7"), ("CCC", "2021-03", "7"),
    ])
    found = {(r.company_id, r.year): (r.sales_growth, r.sales_cagr_3y) for r in history.statement_growth(spark, str(tmp_path)).collect()}
    none = (None, None)
    assert found == {
        ("AAA", "2020-03"): none, ("AAA", "2021-03"): (0.25, None), ("AAA", "2023-03"): (None, pytest.approx(1.0)),
        ("BBB", "2020-03"): none, ("BBB", "2021-03"): none, ("BBB", "2021-12"): none,
    }


def test_a_figure_has_a_version_for_each_change(spark, tmp_path):
    rows = _statements(spark, tmp_path, [("AAA", "2020-03", v) for v in ("1", "1.0", None, None, "1", "2")])
    rows = rows.withColumn("sales", rows.sales.cast("double"))
    found = history.figure_versions(rows, PROFITANDLOSS).where("column_name = 'sales'").orderBy("version").collect()
    assert [(r.version, r.value, r.known_from, r.known_until) for r in found] == [
        (1, 1.0, "f0", "f2"), (2, None, "f2", "f4"), (3, 1.0, "f4", "f5"), (4, 2.0, "f5", None),
    ]


def test_loads_follow_each_other_across_months(spark, tmp_path):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [(1, "t", at(1, 5), 10), (3, "t", at(1, 9), 0), (2, "t", at(4, 1), 25), (4, "t", None, 7), (2, "t", at(4, 1), 25), (1, "u", at(4, 2), None)]
    spark.createDataFrame(
        [(run, name, when, n, n, 0, 0, "LOADED") for run, name, when, n in rows],
        "run_id bigint, table_name string, published_at timestamp, source_rows bigint, loaded_rows bigint, "
        "rejected_rows bigint, conflict_rows bigint, status string",
    ).write.parquet(str(tmp_path / "load_audits.parquet"))
    found = history.load_audit_history(spark, str(tmp_path)).collect()
    assert {(r.table_name, r.run_id): (r.previous_run_id, r.loaded_rows_change) for r in found} == {
        ("t", 1): (None, None), ("t", 3): (1, -10), ("t", 2): (3, 25), ("u", 1): (None, None),
    }
    assert len(found) == 4
