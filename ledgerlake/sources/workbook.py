"""Spreadsheet (``.xlsx``) drops read in parallel: one task decodes one file.

Spark has no Excel source, so files are listed and loaded with the
``binaryFile`` source and each file's first sheet is decoded on an executor
(``mapInArrow``) into long-form cells ``(path, stem, sheet_row, cells)``.
Everything after decoding is DataFrame work: the header row of each file
names its cells, headers are normalised (strip, lower-case, spaces to ``_``),
unnamed columns are dropped, rows whose cells are all missing are dropped,
and files with the same stem are combined by column name.

The decoder covers what sheet drops use: the first sheet, shared and inline
strings, sparse cells, booleans, error cells, cached formula values and
date-styled serial numbers (rendered as ``YYYY-MM-DD``).  Whole numbers are
rendered without ``.0``.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, chain, islice, repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import MISSING_TOKENS, lit, strip_ws_sql

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_MAIN = f"{{{_NS['m']}}}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates (ECMA-376 numFmtId 14-22 and 45-47).
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.date(1899, 12, 30)

#: Bytes of a sheet that are parsed together.
PIECE_BYTES = 1 << 16
#: Characters before the rows of a sheet; where more come, the XML parser reads the sheet.
MOST_HEAD = 1 << 20
#: Sheet rows that a task hands over together.
ROWS_AT_ONCE = 5000
CELLS_SCHEMA = "path string, stem string, sheet_row int, cells array<string>, dated array<boolean>"


#: A piece of a sheet as most programs write it: a cell (column, style, kind, value, inline text), the start
#: of a row (its place), something between them, or anything else, which is left to the XML parser.
_PARTS = re.compile(
    r'(<c)(?: r="([A-Z]+)[0-9]+")?(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?(?:/>|>(?:<f(?: [^<>]*)?(?:(?<=/)>|>[^<]*</f>))?'
    r'(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)?</c>)'
    r'|(<row)(?: r="([0-9]+)")?(?: (?!r=)[\w:]+="[^"<]*")*/?>|</row>|[ \n\t]+|(.)', re.DOTALL
)


class _Columns(dict):
    """Zero-based places of columns by their letters."""

    def __missing__(self, letters: str) -> int:
        n = 0
        for ch in letters:
            n = n * 26 + (ord(ch) - 64)
        self[letters] = n - 1
        return n - 1


def _number_text(value: str, is_date: bool) -> str:
    if not is_date and len(value) < 16 and value.isdecimal() and value.isascii() and value[0] != "0":
        return value
    number = float(value)
    if is_date:
        return (_EXCEL_EPOCH + _dt.timedelta(days=int(number))).isoformat()
    if number.is_integer() and abs(number) < 1e16:
        return str(int(number))
    return repr(number)


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    """Per cell style index: whether its number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        code = fmt.get("formatCode", "").lower()
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", code)
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy") or ("m" in code and "h" not in code)
    out = []
    for xf in root.iterfind("m:cellXfs/m:xf", _NS):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in _DATE_FORMAT_IDS or custom.get(fid, False))
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iterfind("r:Relationship", _PKG_REL) if r.get("Id") == sheet.get(_REL_NS))
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _elements(file, parent: str, tag: str) -> Iterator[ET.Element]:
    """Children ``tag`` of the element ``parent`` one by one; the file is read in pieces, and what was handed over is freed.

    The parser builds the elements of a piece by itself, without a call for each of them.
    """
    builder = ET.TreeBuilder()
    top = builder.start("document", {})
    parser, within, piece = ET.XMLParser(target=builder), None, b" "
    while piece:
        piece = file.read(PIECE_BYTES)
        if piece:
            parser.feed(piece)
        else:
            parser.close()
        if within is None:
            within = top.find(f".//{_MAIN}{parent}")
        if within is not None:
            # The last child may go on in the next piece.
            whole = len(within) - bool(piece)
            for element in within[: max(0, whole)]:
                if element.tag == _MAIN + tag:
                    yield element
            del within[: max(0, whole)]


def _parsed_rows(sheet) -> Iterator[tuple[str, list[tuple]]]:
    """Place of each row and its cells (column, style, kind, value, inline text), read by the XML parser."""
    cell_tag, value_tag, text_tag = _MAIN + "c", _MAIN + "v", _MAIN + "t"
    for row in _elements(sheet, "sheetData", "row"):
        cells = []
        for c in row.iterfind(cell_tag):
            kind = c.get("t", "")
            inline = "".join([t.text or "" for t in c.iter(text_tag)]) if kind == "inlineStr" else ""
            cells.append((c.get("r", "").rstrip("0123456789"), c.get("s", ""), kind, c.findtext(value_tag, ""), inline))
        yield row.get("r", ""), cells


def _plain_text(text: str) -> str:
    return ET.fromstring(f"<t>{text}</t>").text if "&" in text else text


def _plain_rows(block: str) -> list[tuple[str, list[tuple]]] | None:
    """What ``_parsed_rows`` gives for a block of whole rows, found several times faster; None if it holds anything unusual."""
    if "\r" in block:
        return None
    rows: list[tuple[str, list[tuple]]] = []
    escaped = "&" in block
    for cell, column, style, kind, value, inline, row, place, other in _PARTS.findall(block):
        if cell:
            if escaped:
                value, inline = _plain_text(value), _plain_text(inline)
            cells.append((column, style, kind, value, inline))
        elif row:
            cells: list[tuple] = []
            rows.append((place, cells))
        elif other:
            return None
    return rows


#: Numbers, a line each, that stay as they are written: of 15 digits at most, without needless zeros.
_SHORT_NUMBERS = re.compile(r"(?:(?:0|-?(?!0\n|0\.0000)(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{0,5}[1-9])?)\n)*+").fullmatch
#: Formula before a cell's value; its text is not read.
_FORMULA = r"(?:<f(?: [^<>]*+)?(?:(?<=/)>|>[^<]*+</f>))?"
#: Rows with more cells are read cell by cell.
MOST_ALIKE = 500


class _Rows:
    """Texts and date flags of a sheet's rows.

    Most rows of a sheet are alike: a column keeps its style and kind.  One pattern, made
    from rows met before, then finds all values of a row, and values are turned into texts
    column by column.  Rows that differ are read cell by cell.
    """

    def __init__(self, shared: list[str], dates: list[bool]):
        self.shared, self.dates, self.places = shared, dates, _Columns()
        self.forms: dict[int, tuple[str, str, str]] = {}
        self.usual, self.different = None, 0

    def is_date(self, style: str) -> bool:
        return int(style or 0) < len(self.dates) and self.dates[int(style or 0)]

    def row(self, found: list[tuple]) -> tuple[list[str | None], list[bool]]:
        """A row from its cells (column, style, kind, value, inline text)."""
        cells: list[str | None] = []
        dated: list[bool] = []
        col = -1
        for column, style, kind, value, inline in found:
            col, is_date = self.places[column] if column else col + 1, False
            if kind == "inlineStr":
                text = inline
            elif not value:
                text = None
            elif kind == "s":
                text = self.shared[int(value)]
            elif kind == "b":
                text = "TRUE" if value == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = value
            else:
                is_date = self.is_date(style)
                text = _number_text(value, is_date)
            if col >= len(cells):
                dated += [False] * (col + 1 - len(cells))
                cells += [None] * (col + 1 - len(cells))
            cells[col], dated[col] = text, is_date
        return cells, dated

    def learn(self, found: list[tuple]) -> None:
        """Take the columns of a row that differs as usual from now on; seldom, if many rows differ."""
        self.different += 1
        if self.different & (self.different - 1) or len(found) > MOST_ALIKE or not all(cell[0] for cell in found):
            return
        self.forms |= {self.places[column]: (column, style, kind) for column, style, kind, _, _ in found}
        cells = []
        for _, (column, style, kind) in sorted(self.forms.items()):
            shown = f' s="{style}"' * bool(style) + f' t="{kind}"' * bool(kind)
            value = '<is><t(?: xml:space="preserve")?>([^<]*+)</t></is>' if kind == "inlineStr" else f"{_FORMULA}<v>([^<]*+)</v>"
            cells.append(f'(?:<c r="{column}[0-9]++"{shown}>{value}</c>)?+')
        self.usual = re.compile(rf'<row r="([0-9]+)"(?: (?!r=)[\w:]+="[^"<]*")*>{"".join(cells)}</row>[ \n\t]*+').match

    def texts(self, style: str, kind: str, values: tuple[str | None, ...]) -> list[str | None]:
        """Texts of a column's values; None stands for an absent cell."""
        if kind == "inlineStr":
            return values
        if kind == "s":
            return [self.shared[int(v)] if v else None for v in values]
        if kind == "b":
            return [("TRUE" if v == "1" else "FALSE") if v else None for v in values]
        if kind in ("str", "e"):
            return [v or None for v in values]
        if self.is_date(style):
            return [_number_text(v, True) if v else None for v in values]
        filled = [v for v in values if v]
        lines = "\n".join([*filled, ""]).replace(".0\n", "\n")
        short = _SHORT_NUMBERS(lines) and lines.count("\n") == len(filled)
        numbers = lines.split("\n") if short else [_number_text(v, False) for v in filled]
        if len(filled) == len(values):
            return numbers[: len(values)]
        numbers = iter(numbers)
        return [next(numbers) if v else None for v in values]

    def alike(self, matches: list[re.Match], escaped: bool) -> list[tuple[str, list, list]]:
        """Rows that the usual pattern has matched."""
        at, *found = zip(*[match.groups() for match in matches])
        width, dated = max(self.forms, default=-1) + 1, {}
        cells = [(None,) * len(at)] * width
        for (column, (_, style, kind)), values in zip(sorted(self.forms.items()), found):
            if escaped:
                values = [_plain_text(v) if v and "&" in v else v for v in values]
            cells[column] = self.texts(style, kind, values)
            if kind not in ("inlineStr", "s", "b", "str", "e") and self.is_date(style):
                dated[column] = [text is not None for text in cells[column]]
        texts = map(list, zip(*cells) if width else repeat(()))
        no_dates = [False] * len(at)
        flags = map(list, zip(*[dated.get(column, no_dates) for column in range(width)])) if dated else repeat([False] * width)
        # Rows end with their last cell.
        widths = [0, 0, *[column + 1 for column in sorted(self.forms)]]
        ends = [widths[match.lastindex] for match in matches]
        if min(ends) == width:
            return list(zip(at, texts, flags))
        return [(place, row[:end], dates[:end]) for place, row, dates, end in zip(at, texts, flags, ends)]

    def block(self, block: str) -> list[tuple[str, list, list]] | None:
        """Place, texts and date flags of whole rows; None if they hold anything unusual."""
        if "\r" in block:
            return None
        rows: list[tuple[str, list, list]] = []
        at, escaped = 0, "&" in block
        while at < len(block):
            matches = []
            while self.usual and (match := self.usual(block, at)):
                matches.append(match)
                at = match.end()
            if matches:
                rows += self.alike(matches, escaped)
            if at < len(block):
                end = block.find("</row>", at) + len("</row>")
                found = _plain_rows(block[at:end] if end > at else block[at:])
                if found is None:
                    return None
                rows += [(place, *self.row(cells)) for place, cells in found]
                if found:
                    self.learn(found[-1][1])
                at = end if end > at else len(block)
        return rows


def _rows(z: zipfile.ZipFile, name: str, sheet_rows: _Rows) -> Iterator[tuple[str, list, list]]:
    """Place, texts and date flags of a sheet's rows; the XML parser takes over at the first block with unusual markup."""
    given = 0
    with z.open(name) as file:
        sheet = io.TextIOWrapper(file, "utf-8", errors="surrogateescape", newline="")
        text, piece, start = "", " ", -1
        while piece and start < 0 and len(text) < MOST_HEAD:
            piece = sheet.read(PIECE_BYTES)
            text += piece
            start = text.find("<sheetData>")
        head, text = text[:start], text[start + len("<sheetData>"):]
        usual = start >= 0 and f' xmlns="{_NS["m"]}"' in head and "<!" not in head and not re.search(r"encoding=.(?!utf-8)", head, re.IGNORECASE)
        while usual:
            end = text.find("</sheetData>")
            cut = end if end >= 0 else text.rfind("</row>") + len("</row>") if "</row>" in text else 0
            rows = sheet_rows.block(text[:cut])
            if rows is None:
                break
            yield from rows
            given += len(rows)
            if end >= 0:
                return
            piece = sheet.read(PIECE_BYTES)
            if not piece:
                break
            text = text[cut:] + piece
    with z.open(name) as sheet:
        for place, found in islice(_parsed_rows(sheet), given, None):
            yield place, *sheet_rows.row(found)


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[str | None], list[bool]]]:
    """(1-based sheet row, cell texts, date-styled flags) for each row of the first sheet; absent cells are None.

    Rows are decoded as they are asked for.  Besides the file itself only its table of
    shared texts is held.  Rows and cells without a place follow those before them.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as texts:
                shared = ["".join(t.text or "" for t in item.iter(_MAIN + "t")) for item in _elements(texts, "sst", "si")]
        place = 0
        for at, cells, dated in _rows(z, _first_sheet(z), _Rows(shared, _date_styles(z))):
            place = int(at or place + 1)
            yield place, cells, dated


def _lists(rows: tuple[list, ...], kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(accumulate(map(len, rows), initial=0), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(list(chain.from_iterable(rows)), kind))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path = path.as_py()
            stem = posixpath.splitext(posixpath.basename(path))[0]
            rows = decode_workbook(content.as_py())
            while chunk := list(islice(rows, ROWS_AT_ONCE)):
                places, cells, dated = zip(*chunk)
                # Most sheets have no dates, so their flags are left out.
                flags = _lists(dated, pa.bool_()) if any(map(any, dated)) else pa.nulls(len(chunk), pa.list_(pa.bool_()))
                columns = [pa.repeat(path, len(chunk)), pa.repeat(stem, len(chunk)), pa.array(places, pa.int32()), _lists(cells, pa.string()), flags]
                yield pa.record_batch(columns, ["path", "stem", "sheet_row", "cells", "dated"])


def workbook_cells(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Long-form cells of every ``.xlsx`` file under ``paths`` (folders or globs, non-recursive).

    The decoder is shipped to the Python workers by value, so executors need
    only the standard library, pandas and pyarrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    return files.select("path", "content").mapInArrow(_decode_batches, CELLS_SCHEMA)


def header_offsets(cells: DataFrame, default, per_stem: Mapping[str, int] | None = None) -> DataFrame:
    """Zero-based header row per file as a column ``header_at``: by stem, else ``default`` (int or Column)."""
    at = default if not isinstance(default, int) else F.lit(default)
    for stem, offset in (per_stem or {}).items():
        at = F.when(F.col("stem") == stem, F.lit(offset)).otherwise(at)
    return cells.withColumn("header_at", at)


_HEADER = f"transform(cells, h -> replace(lower({strip_ws_sql('h')}), ' ', '_'))"
#: A name that an earlier column of the sheet has gets the number of the repeat.
_UNIQUE_HEADER = (
    "transform(header, (h, i) -> CASE WHEN h != '' AND array_contains(slice(header, 1, i), h) "
    "THEN concat(h, '.', size(filter(slice(header, 1, i), e -> e = h))) ELSE h END)"
)
_MISSING = "array(" + ", ".join(lit(t) for t in MISSING_TOKENS) + ")"


def sheet_rows(cells: DataFrame, default_header=0, per_stem: Mapping[str, int] | None = None,
               land: Callable[[DataFrame], DataFrame] = lambda first: first):
    """Data rows beside their file's header, and header positions of every file.

    Returns ``(rows, headers)``: rows as ``(path, stem, sheet_row, header, cells, dated)``,
    without those whose cells are all missing; headers as ``(path, stem, position, name)``
    without unnamed columns (blank or ``unnamed:``).  The header is sheet row
    ``header_at + 1``, so a title row above it is skipped.  ``land`` may write the header
    rows, one for each file, and read them back: names are then worked out for them alone,
    and Spark knows how few they are when it joins them to the data.
    """
    marked = header_offsets(cells, default_header, per_stem)
    first = land(marked.where(F.col("sheet_row") == F.col("header_at") + 1).select("path", "stem", F.col("sheet_row").alias("header_row"), "cells"))
    headers = first.select("path", "stem", "header_row", F.expr(_HEADER).alias("header")).withColumn("header", F.expr(_UNIQUE_HEADER))
    data = cells.join(headers.drop("stem"), "path").where(F.col("sheet_row") > F.col("header_row"))
    rows = data.select("path", "stem", "sheet_row", "header", "cells", "dated").where(
        F.expr(f"exists(cells, v -> v IS NOT NULL AND NOT array_contains({_MISSING}, v))")
    )
    positions = headers.select("path", "stem", F.posexplode("header").alias("position", "name"))
    return rows, positions.where("name IS NOT NULL AND name != '' AND NOT startswith(name, 'unnamed:')")


def columns_by_stem(rows: DataFrame, headers: DataFrame) -> dict[str, list[tuple[str, bool]]]:
    """Per stem, ``(column, all cells are dates)`` for named columns holding a non-missing value, in header order.

    The listing is one row per (stem, column), small enough for the driver.
    """
    filled = rows.select("stem", F.expr("inline(arrays_zip(header, cells, coalesce(dated, array())))").alias("name", "v", "is_date")).where(
        f"v IS NOT NULL AND NOT array_contains({_MISSING}, v)"
    ).groupBy("stem", "name").agg(F.bool_and(F.coalesce("is_date", F.lit(False))).alias("all_dates"))
    order = headers.groupBy("stem", "name").agg(F.min("position").alias("position"))
    out: dict[str, list[tuple[str, bool]]] = {}
    for r in order.join(filled, ["stem", "name"]).orderBy("stem", "position", "name").collect():
        out.setdefault(r.stem, []).append((r.name, bool(r.all_dates)))
    return out


def raw_tables(rows: DataFrame, columns: Mapping[str, list[tuple[str, bool]]]) -> dict[str, DataFrame]:
    """One raw table per stem, combined across files by column name, with lineage columns.

    Cells are text, except that a column whose every filled cell is date-styled
    becomes a date column (as sheet readers type such columns), so a period
    column typed as dates keeps its date-ness.  In a period column that also holds
    text, a date cell stands for its month.
    """
    def cell(name: str, all_dates: bool):
        place = (F.array_position("header", name) - 1).cast("int")
        value = F.get("cells", place)
        if name == "year" and not all_dates:
            value = F.when(F.get("dated", place), F.substring(value, 1, 7)).otherwise(value)
        return (F.to_date(value) if all_dates else value).alias(name)

    return {
        stem: rows.where(F.col("stem") == stem).select(
            *[cell(c, d) for c, d in names],
            F.col("path").alias("source_file"),
            F.col("sheet_row").cast("bigint").alias("source_row"),
        )
        for stem, names in columns.items()
    }
