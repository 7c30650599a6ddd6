"""Load jobs on hand-built inputs: appending a price drop, bootstrapping tables, the command line."""

import datetime as dt

from ledgerlake.__main__ import main
from ledgerlake.plans import load
from ledgerlake.tables import ALL_TABLES

PRICE_SCHEMA = (
    "id bigint, company_id string, date string, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint, adjusted_close double, received_at timestamp, source_file string, "
    "source_row bigint"
)
WHEN = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def _quotes(spark, rows):
    return spark.createDataFrame(
        [(i, c, d, 1.0, 1.0, 1.0, close, 10, close, WHEN, f, r) for i, c, d, close, f, r in rows], PRICE_SCHEMA
    )


def _stored(spark, path, rows):
    stored = _quotes(spark, rows).selectExpr(
        "id", "company_id", "to_date(date) AS date", "open_price", "high_price", "low_price", "close_price",
        "volume", "adjusted_close",
    )
    load.write_prices(stored, path)


def test_price_drop_with_a_stored_key_is_rejected_whole(spark, tmp_path):
    companies = spark.createDataFrame([("AAA", "a")], "id string, company_name string")
    path = str(tmp_path / "prices")
    _stored(spark, path, [(1, "AAA", "2024-07-01", 10.0, "m1", 1)])
    drop = _quotes(spark, [(2, "aaa ", "2024-07-01", 11.0, "m2", 1), (3, "AAA", "2024-07-02", 12.0, "m2", 2)])
    [row] = load.append_price_drop(spark, drop, companies, path).collect()
    assert (row.status, row.loaded_rows, row.rejected_rows) == ("REJECTED: UNIQUE", 0, 2)
    assert spark.read.parquet(path).count() == 1


def test_price_drop_is_appended_when_it_passes(spark, tmp_path):
    companies = spark.createDataFrame([("AAA", "a")], "id string, company_name string")
    path = str(tmp_path / "prices")
    _stored(spark, path, [(1, "AAA", "2024-07-01", 10.0, "m1", 1)])
    # one orphan (ZZZ), and two deliveries of one day whose closes disagree
    drop = _quotes(spark, [
        (2, "AAA", "2024-07-02", 11.0, "m2", 1), (3, "AAA", "2024-07-02", 11.5, "m2", 2),
        (4, "ZZZ", "2024-07-02", 1.0, "m2", 3),
    ])
    [row] = load.append_price_drop(spark, drop, companies, path).collect()
    assert (row.source_rows, row.loaded_rows, row.rejected_rows, row.conflict_rows) == (3, 1, 1, 2)
    assert row.status == "LOADED_WITH_REJECTIONS"
    stored = {r.id: r.close_price for r in spark.read.parquet(path).collect()}
    assert stored == {1: 10.0, 2: 11.0}


def test_price_drop_is_held_against_all_months(spark, tmp_path):
    companies = spark.createDataFrame([("AAA", "a")], "id string, company_name string")
    path = str(tmp_path / "prices")
    _stored(spark, path, [])
    first = _quotes(spark, [(5, "AAA", "2023-01-31", 10.0, "m1", 1), (9, "AAA", "2024-07-01", 10.0, "m1", 2)])
    assert load.append_price_drop(spark, first, companies, path).first().status == "LOADED"
    for rows, status in [
        ([(5, "AAA", "2024-07-02", 1.0, "m2", 1)], "REJECTED: PRIMARY KEY"),  # the id stands in another month
        ([(6, "AAA", "2023-01-31", 1.0, "m2", 1), (7, "AAA", "2024-08-01", 1.0, "m2", 2)], "REJECTED: UNIQUE"),
        ([(6, "AAA", "n/a", 1.0, "m2", 1)], "REJECTED: NOT NULL"),
        ([], "LOADED"),
        ([(6, "AAA", "2023-01-30", 1.0, "m2", 1)], "LOADED"),
    ]:
        assert load.append_price_drop(spark, _quotes(spark, rows), companies, path).first().status == status
    stored = load.read_prices(spark, path)
    assert {(r.id, r.month) for r in stored.collect()} == {(5, 202301), (6, 202301), (9, 202407)}


def test_bootstrap_reload_and_refresh_share_stored_tables(spark, odd, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    rows = {r.table_name: r for r in load.schema_bootstrap(spark, warehouse=warehouse).collect()}
    assert set(rows) == {s.name for s in ALL_TABLES}
    assert rows["stock_prices"].types[2] == "date" and rows["stock_prices"].business_key == ["company_id", "date"]
    assert all(load.stored_table(spark, warehouse, name).isEmpty() for name in rows)
    assert load.refresh_ratios(spark, warehouse).isEmpty()

    audit = load.full_reload(spark, odd, warehouse, tables=("profitandloss", "balancesheet")).collect()
    stored = {r.table_name: load.stored_table(spark, warehouse, r.table_name).count() for r in audit}
    assert stored == {r.table_name: r.loaded_rows for r in audit}
    load.schema_bootstrap(spark, warehouse=warehouse)  # adds the tables that this load left out, and changes no other
    assert load.stored_table(spark, warehouse, "stock_prices").isEmpty()
    assert {name: load.stored_table(spark, warehouse, name).count() for name in stored} == stored

    pnl, bs = (load.stored_table(spark, warehouse, name) for name in ("profitandloss", "balancesheet"))
    expected = pnl.join(bs, ["company_id", "year"]).count()
    assert load.refresh_ratios(spark, warehouse).count() == expected
    if expected:
        assert load.read_computed_ratios(spark, f"{warehouse}/computed_ratios").count() == expected


def test_command_line_writes_a_result(spark, small, tmp_path):
    out = str(tmp_path / "result")
    assert main(["company_count", small, "--out", out]) == 0
    assert spark.read.parquet(out).first().total_companies > 0
