"""Building blocks of the DuckDB restatements kept beside the queries.

Each restatement says what a query returns, independently of the Spark
code: DuckDB regular expressions (RE2), ``QUALIFY`` for keep-first, plain
CTE chains for the fiscal-period rule.  Tests run them over the raw tables
(registered as views under their table names) and compare with the Spark
result.  Nothing here runs in a Spark job.
"""

from __future__ import annotations

from ..functions.periods import MONTH_ABBREVIATIONS, MONTH_NAMES
from ..functions.text import MISSING_TOKENS
from ..tables import SPECS

# Unicode whitespace for RE2 (whose \s is ASCII only), plus the separators \x1c-\x1f.
_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_ABBR = "|".join(MONTH_ABBREVIATIONS)
_FULL = "|".join(MONTH_NAMES)


def missing(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def ticker(x: str) -> str:
    v = missing(f"CAST({x} AS VARCHAR)")
    return f"(CASE WHEN {v} IS NULL OR {strip(v)} = '' THEN 'MISSING' ELSE upper({strip(v)}) END)"


def company(x: str) -> str:
    t = ticker(x)
    return f"(CASE WHEN {t} = 'AGTL' THEN 'ATGL' ELSE {t} END)"


def number(x: str) -> str:
    v = f"CAST({x} AS VARCHAR)"
    s = strip(v)
    return (
        f"(CASE WHEN {v} IS NULL OR {v} IN ({_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity)') THEN "
        f"(CASE WHEN starts_with({s}, '-') THEN -'infinity'::DOUBLE ELSE 'infinity'::DOUBLE END) END)"
    )


def no_nan(x: str) -> str:
    # compared as text: this DuckDB's isnan() misses NaNs read from Parquet
    return f"(CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {x} END)"


def quote_date(x: str) -> str:
    t = strip(missing(f"CAST({x} AS VARCHAR)"))
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)"
    )


def _month(name: str) -> str:
    cases = " ".join(f"WHEN '{a}' THEN '{i:02d}'" for i, a in enumerate(MONTH_ABBREVIATIONS, start=1))
    return f"(CASE lower(substr({name}, 1, 3)) {cases} END)"


def _year4(y: str) -> str:
    return (
        f"(CASE WHEN length({y}) = 2 THEN CAST(CASE WHEN CAST({y} AS INTEGER) < 69 THEN CAST({y} AS INTEGER) + 2000 "
        f"ELSE CAST({y} AS INTEGER) + 1900 END AS VARCHAR) ELSE {y} END)"
    )


def _dated(s: str) -> str:
    fy = f"regexp_extract({s}, '(?i)^FY ?([0-9]{{2}}|[0-9]{{4}})$', 1)"
    abbr = f"'(?i)^({_ABBR})[- ]([0-9]{{2}}|[0-9]{{4}})$'"
    full = f"'(?i)^({_FULL})[- ]([0-9]{{4}})$'"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN {s} "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}') THEN NULL "
        f"WHEN {fy} <> '' THEN (CASE WHEN length({fy}) = 2 THEN '20' || {fy} ELSE {fy} END) || '-03' "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}') THEN {s} || '-03' "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}\\.5') THEN substr({s}, 1, 4) || '-09' "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}\\.0+') THEN substr({s}, 1, 4) || '-03' "
        f"WHEN regexp_extract({s}, {abbr}, 1) <> '' THEN {_year4(f'regexp_extract({s}, {abbr}, 2)')} || '-' || "
        f"{_month(f'regexp_extract({s}, {abbr}, 1)')} "
        f"WHEN regexp_extract({s}, {full}, 1) <> '' THEN regexp_extract({s}, {full}, 2) || '-' || "
        f"{_month(f'regexp_extract({s}, {full}, 1)')} END)"
    )


def with_period(source: str, column: str = "year", out: str = "year") -> str:
    """``source`` (a FROM item) with its period column replaced by the canonical period, as a subquery."""
    stub = "'(?i)^(.+?) ([0-9]+)m?$'"
    stub_base = f"'(?i)^({_ABBR}|{_FULL})[- ]([0-9]{{2}}|[0-9]{{4}})$'"
    raw = missing(f"CAST({column} AS VARCHAR)")
    cleaned = f"CASE WHEN {raw} IS NULL THEN NULL ELSE regexp_replace({strip(raw)}, '{_WS}+', ' ', 'g') END"
    dropped = "p_t, p_base, p_months, p_src, p_dated" + (f", {column}" if out == column else "")
    return (
        f"(SELECT * EXCLUDE ({dropped}), "
        "CASE WHEN p_t IS NULL OR p_t = '' THEN 'PARSE_ERROR' WHEN upper(p_t) = 'TTM' THEN 'TTM' "
        "WHEN p_months IS NOT NULL THEN coalesce(p_dated || '-' || p_months || 'M', 'PARSE_ERROR') "
        f"ELSE coalesce(p_dated, 'PARSE_ERROR') END AS {out} FROM "
        f"(SELECT *, {_dated('p_src')} AS p_dated FROM "
        "(SELECT *, CASE WHEN p_months IS NOT NULL THEN p_base ELSE p_t END AS p_src FROM "
        f"(SELECT *, CASE WHEN regexp_full_match(p_base, {stub_base}) "
        f"THEN CAST(CAST(regexp_extract(p_t, {stub}, 2) AS HUGEINT) AS VARCHAR) END AS p_months FROM "
        f"(SELECT *, regexp_extract(p_t, {stub}, 1) AS p_base FROM "
        f"(SELECT *, {cleaned} AS p_t FROM {source}))))))"
    )


def normalised(name: str) -> str:
    """SELECT of the normalised rows of raw table ``name`` (without the period rule)."""
    spec = SPECS[name]
    cols = []
    for c, kind in spec.columns:
        if c == "year":
            cols.append("year")
        elif c in ("id", "company_id") and kind == "string":
            cols.append(f"{company(c)} AS {c}")
        elif c == "date":
            cols.append(f"{quote_date(c)} AS date")
        elif c in spec.text_measures:
            cols.append(f"{number(c)} AS {c}")
        elif kind == "double":
            cols.append(f"{no_nan(f'CAST({c} AS DOUBLE)')} AS {c}")
        elif kind == "bigint":
            cols.append(c)
        else:
            cols.append(f"{missing(c)} AS {c}")
    lineage = []
    if spec.business_key:
        lineage = ["source_file", "source_row"] + (["received_at"] if name == "stock_prices" else [])
    body = f"SELECT {', '.join(cols + lineage)} FROM {name}"
    return f"SELECT * FROM {with_period(f'({body})')}" if spec.has_year else body


def loaded_ctes(*names: str) -> str:
    """``WITH`` clause defining n_<table> (normalised), parents, and l_<table> (loaded rows)."""
    parts = ["n_companies AS (" + normalised("companies") + ")",
             "parents AS (SELECT DISTINCT id AS company_id FROM n_companies WHERE id <> 'MISSING')"]
    for name in names:
        if name == "companies":
            continue
        spec = SPECS[name]
        parts.append(f"n_{name} AS ({normalised(name)})")
        kept = f"SELECT * FROM n_{name} WHERE company_id IN (SELECT company_id FROM parents)"
        if spec.business_key:
            keys = ", ".join(spec.business_key)
            kept += f" QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY source_file, source_row) = 1"
        parts.append(f"l_{name} AS ({kept})")
    return "WITH " + ",\n".join(parts) + "\n"


def latest(table: str, exclude_ttm: bool) -> str:
    where = "WHERE year <> 'TTM'" if exclude_ttm else ""
    return (
        f"(SELECT * FROM l_{table} {where} QUALIFY rank() OVER (PARTITION BY company_id ORDER BY year DESC) = 1)"
    )


def shown(x: str) -> str:
    """Message text of a double: whole numbers without decimals, null as None."""
    return (
        f"(CASE WHEN {x} IS NULL THEN 'None' WHEN {x} = round({x}) AND abs({x}) < 1e18 "
        f"THEN CAST(CAST({x} AS HUGEINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END)"
    )


def two_dp(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 'None' ELSE printf('%.2f', {x}) END)"


def raw_with_context(name: str) -> str:
    """Raw rows of ``name`` with normalised company and period beside the raw cells."""
    body = f"SELECT *, {company('company_id')} AS n_company_id FROM {name}"
    return with_period(f"({body})", column="year", out="n_year")
