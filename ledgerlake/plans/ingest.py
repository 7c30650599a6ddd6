"""Workbook ingestion jobs: folders of drops, the twelve-file manifest, and two roots.

Files are decoded once (in parallel, one task per file) and landed as Parquet
in the run folder; header handling, clean-up and the per-stem tables are
DataFrame work over that landed copy.  Only file names, column names and
counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.union import union_all
from ..sources.workbook import columns_by_stem, raw_tables, sheet_rows, workbook_cells
from ..storage import new_run_folder, write_parquet
from ..tables import ALL_TABLES, SPECS
from .reconciliation import column_contract

CORE_HEADER_ROW = 1
SUPPORTING_HEADER_ROW = 0
CORE_STEMS = tuple(t.name for t in ALL_TABLES if t.core)
SUPPORTING_STEMS = tuple(t.name for t in ALL_TABLES if not t.core)

SUMMARY_SCHEMA = "table_name string, files bigint, rows bigint, columns array<string>"


class MissingWorkbooks(FileNotFoundError):
    pass


class ColumnContractError(ValueError):
    pass


def _tables(spark: SparkSession, paths: Sequence[str], run: str, default_header,
            per_stem: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
    cells = write_parquet(workbook_cells(spark, list(paths)), f"{run}/cells")
    rows, headers = sheet_rows(cells, default_header, per_stem, lambda first: write_parquet(first, f"{run}/headers"))
    return raw_tables(rows, columns_by_stem(rows, headers))


def summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per ingested table: files, data rows and column names."""
    parts = [
        df.agg(F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(stem).alias("table_name"), "files", "rows",
            F.array(*[F.lit(c) for c in df.columns if c not in ("source_file", "source_row")]).alias("columns"),
        )
        for stem, df in sorted(tables.items())
    ]
    if not parts:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return union_all(parts)


def ingest_workbook_folders(spark: SparkSession, folders: Sequence[str], header_row: int = 0,
                            header_rows: Mapping[str, int] | None = None, run: str | None = None) -> dict[str, DataFrame]:
    """Every ``.xlsx`` in ``folders`` (globs allowed) as one raw table per file stem.

    Same-stem files from different drops are combined by column name; lineage
    columns ``source_file`` and ``source_row`` record where each row was read.
    Raises when there is no workbook.
    """
    run = run or new_run_folder(spark, "workbook_ingest")
    tables = _tables(spark, folders, run, header_row, header_rows)
    if not tables:
        raise MissingWorkbooks(f"no workbooks in {', '.join(folders)}")
    return tables


def _present(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).select("path")
        return True
    except AnalysisException:
        return False


def ingest_manifest(spark: SparkSession, core_folder: str, supporting_folder: str,
                    run: str | None = None) -> dict[str, DataFrame]:
    """Exactly the seven core and five supporting workbooks, each checked against its column contract.

    The folders may be globs; a workbook found in several of them is one table in parts.
    Raises when a workbook is absent or a table lacks expected columns; other
    files in the folders are ignored.
    """
    expected = [f"{core_folder.rstrip('/')}/{s}.xlsx" for s in CORE_STEMS]
    expected += [f"{supporting_folder.rstrip('/')}/{s}.xlsx" for s in SUPPORTING_STEMS]
    absent = [p for p in expected if not _present(spark, p)]
    if absent:
        raise MissingWorkbooks(f"missing workbooks: {', '.join(absent)}")
    run = run or new_run_folder(spark, "manifest_ingest")
    offsets = {s: CORE_HEADER_ROW for s in CORE_STEMS} | {s: SUPPORTING_HEADER_ROW for s in SUPPORTING_STEMS}
    tables = _tables(spark, expected, run, 0, offsets)
    problems = []
    for name in CORE_STEMS + SUPPORTING_STEMS:
        df = tables.get(name)
        missing = list(SPECS[name].column_names) if df is None else column_contract(df, SPECS[name].column_names)
        if missing:
            problems.append(f"{name}: {', '.join(missing)}")
    if problems:
        raise ColumnContractError("missing columns: " + "; ".join(problems))
    return tables


def stems_in(spark: SparkSession, folder: str) -> set[str]:
    """File stems of the ``.xlsx`` files directly in ``folder`` (file listing only; contents are not read)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    stems = listing.select(F.regexp_extract("path", r"([^/]*)\.xlsx$", 1).alias("stem")).distinct()
    return {r.stem for r in stems.collect()}


def ingest_two_roots(spark: SparkSession, raw_root: str, supporting_root: str,
                     run: str | None = None) -> dict[str, DataFrame]:
    """All workbooks of two roots, headers on the second row under ``raw_root`` and the first under
    ``supporting_root`` (each a folder or a glob); a stem found in both roots is refused."""
    both = stems_in(spark, raw_root) & stems_in(spark, supporting_root)
    if both:
        raise ValueError(f"table stems found in both roots: {', '.join(sorted(both))}")
    run = run or new_run_folder(spark, "multi_root_ingest")
    first = _tables(spark, [raw_root], f"{run}/raw", CORE_HEADER_ROW)
    return first | _tables(spark, [supporting_root], f"{run}/supporting", SUPPORTING_HEADER_ROW)
