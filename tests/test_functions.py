"""Value cases for the column functions (periods, tickers, numbers, dates, printing)."""

import pytest

from ledgerlake.functions import company_key, is_numeric_cell, num, price_date, show_2dp, show_number, ticker

PERIODS = [
    # month and year
    ("Jan 2011", "2011-01"), ("jan-11", "2011-01"), ("February 2012", "2012-02"), ("AUGUST-2018", "2018-08"),
    ("May  2020\n", "2020-05"), ("May 20", "2020-05"), ("Nov-68", "2068-11"), ("Nov-69", "1969-11"),
    ("June 20", "PARSE_ERROR"), ("Juneau 2020", "PARSE_ERROR"), ("2018-12", "2018-12"), ("2018-00", "PARSE_ERROR"),
    # years alone end in March, half years in September
    ("2019", "2019-03"), ("2019.000", "2019-03"), ("2019.5", "2019-09"), ("2019.50", "PARSE_ERROR"),
    ("FY07", "2007-03"), ("fy 2007", "2007-03"), ("FY 99", "2099-03"), ("FY7", "PARSE_ERROR"),
    # stub periods
    ("Jul 2014 3m", "2014-07-3M"), ("July 2014 03", "2014-07-3M"), ("Jul-14 15M", "2014-07-15M"),
    ("July-14 9m", "PARSE_ERROR"), ("FY14 9m", "PARSE_ERROR"), ("2014-07-3M", "PARSE_ERROR"), ("Jule 2014 3", "PARSE_ERROR"),
    # trailing twelve months, and what is no period
    (" \tTTM ", "TTM"), ("tTm", "TTM"), ("TTM 2020", "PARSE_ERROR"), ("H1 2020", "PARSE_ERROR"), ("2020-21", "PARSE_ERROR"),
    ("2018-12-31", "PARSE_ERROR"), ("N/A", "PARSE_ERROR"), ("", "PARSE_ERROR"), (None, "PARSE_ERROR"),
]


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {kind}")


def test_tickers_and_aliases(spark):
    cases = [
        ("tcs", "TCS", "TCS"), ("  bajaj-auto ", "BAJAJ-AUTO", "BAJAJ-AUTO"), ("m&m", "M&M", "M&M"),
        ("Infy\t", "INFY", "INFY"), ("x ", "X", "X"), ("", "MISSING", "MISSING"), (None, "MISSING", "MISSING"),
        ("   ", "MISSING", "MISSING"), ("N/A", "MISSING", "MISSING"), ("agtl", "AGTL", "ATGL"), (" ATGL", "ATGL", "ATGL"),
        ("a b", "A B", "A B"),
    ]
    df = _one_column(spark, [c for c, _, _ in cases]).select("c", ticker("c").alias("t"), company_key("c").alias("k"))
    got = {r.c: (r.t, r.k) for r in df.collect()}
    assert got == {c: (t, k) for c, t, k in cases}
    again = df.select(company_key("k").alias("k2"), "k").collect()
    assert all(r.k2 == r.k for r in again)


def test_numeric_cells(spark):
    cases = [
        ("1234", 1234.0, True), (" 1.5e3 ", 1500.0, True), ("1,234", None, False), ("-", None, False),
        ("#REF!", None, False), ("nil", None, False), ("1d", None, False), ("0x1p3", None, False),
        ("inf", float("inf"), True), ("-Infinity", float("-inf"), True), ("", None, False), (None, None, False),
        ("N/A", None, False), (".5", 0.5, True), ("5.", 5.0, True), ("+3", 3.0, True), ("—", None, False),
        ("-43", -43.0, True), ("1_000", None, False),
    ]
    df = _one_column(spark, [c for c, _, _ in cases]).select("c", num("c").alias("v"), is_numeric_cell("c").alias("ok"))
    got = {r.c: (r.v, r.ok) for r in df.collect()}
    assert got == {c: (v, ok) for c, v, ok in cases}


def test_quote_dates(spark):
    cases = [
        ("2021-02-28", "2021-02-28"), ("2021-02-30", None), ("31/31/2020", None), ("04/17/2017", "2017-04-17"),
        ("2013-05-30 13:38:48", "2013-05-30"), ("2013-05-30 25:00:00", None), ("n/a", None), ("TBD", None),
        ("", None), (None, None), (" 2020-01-05 ", "2020-01-05"), ("2020-1-5", None),
    ]
    df = _one_column(spark, [c for c, _ in cases]).select("c", price_date("c").cast("string").alias("d"))
    assert {r.c: r.d for r in df.collect()} == dict(cases)


@pytest.mark.parametrize(
    "value,shown,two",
    [
        (1000.0, "1000", "1000.00"), (0.25, "0.25", "0.25"), (1.5e-7, "0.00000015", "0.00"),
        (1e20, "100000000000000000000", "100000000000000000000.00"), (12345678.5, "12345678.5", "12345678.50"),
        (-43.0, "-43", "-43.00"), (2.675, "2.675", "2.67"), (0.1 + 0.2, "0.30000000000000004", "0.30"),
        (None, "None", "None"), (float("inf"), "inf", "inf"),
    ],
)
def test_number_printing(spark, value, shown, two):
    row = spark.createDataFrame([(value,)], "x double").select(show_number("x").alias("s"), show_2dp("x").alias("t")).first()
    assert (row.s, row.t) == (shown, two)
