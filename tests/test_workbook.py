"""Sheet clean-up on cells made up for the tests."""

import io
import subprocess
import sys
import tracemalloc
import zipfile

from pyspark import cloudpickle

from ledgerlake.sources import workbook
from ledgerlake.sources.workbook import CELLS_SCHEMA, columns_by_stem, decode_workbook, raw_tables, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _table(spark, files):
    cells = [
        (f"{name}/t.xlsx", "t", k, row, [name == "dates" and k > 1 and i == 0 for i in range(len(row))])
        for name, rows in files.items() for k, row in enumerate(rows, start=1)
    ]
    rows, headers = sheet_rows(spark.createDataFrame(cells, CELLS_SCHEMA))
    return raw_tables(rows, columns_by_stem(rows, headers))["t"]


def test_dated_periods_stand_beside_text_ones(spark):
    table = _table(spark, {"dates": [["Year", "Sales"], ["2023-03-31", "1"]], "texts": [["Year", "Sales"], ["Mar 2024", "2"]]})
    assert {(r.year, r.sales) for r in table.collect()} == {("2023-03", "1"), ("Mar 2024", "2")}


def test_repeated_and_missing_headers(spark):
    table = _table(spark, {"a": [["Sales", "sales", None], ["1", "2", None], [None, None, "note"], [None, "", None]]})
    assert table.columns == ["sales", "sales.1", "source_file", "source_row"]
    assert [tuple(r)[:2] + (r.source_row,) for r in table.orderBy("source_row").collect()] == [("1", "2", 2), (None, None, 3)]


def _workbook(sheet: str) -> bytes:
    """A workbook with one sheet (its rows as XML) and two shared texts."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="sheet.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>plain</t></si><si><r><t>in </t></r><r><t>parts</t></r></si></sst>',
        "xl/sheet.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_cells_without_places_follow_each_other():
    sheet = '<row r="3"><c t="s"><v>1</v></c><c r="C3" t="b"><v>1</v></c><c><v>2.50</v></c></row><row><c t="s"><v>0</v></c></row><row r="9"/>'
    assert [(place, cells) for place, cells, _ in decode_workbook(_workbook(sheet))] == [(3, ["in parts", None, "TRUE", "2.5"]), (4, ["plain"]), (9, [])]


def test_sheets_are_read_alike_in_pieces_of_any_size(monkeypatch):
    content = _workbook('<row r="2"><c r="B2"><v>1.50</v></c><c r="AA2" t="str"><v>a &lt; b</v></c></row><row/><row><c><v>7</v></c></row>')
    rows = []
    for size in (1, 13, 1 << 20):
        monkeypatch.setattr(workbook, "PIECE_BYTES", size)
        rows.append(list(decode_workbook(content)))
    assert rows[0] == [(2, [None, "1.5", *[None] * 24, "a < b"], [False] * 27), (3, [], []), (4, ["7"], [False])]
    assert rows[0] == rows[1] == rows[2]


def test_a_large_sheet_is_decoded_in_little_memory():
    content = _workbook("".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c><c r="B{k}" t="s"><v>0</v></c></row>' for k in range(1, 40_001)))
    tracemalloc.start()
    assert sum(int(cells[0]) for _, cells, _ in decode_workbook(content)) == 40_000 * 40_001 // 2
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_000_000


def test_unusual_markup_amid_plain_rows_is_read_alike(monkeypatch):
    plain = '<row r="1" spans="1:3"><c r="A1" s="0"><f>B1*2</f><v>0.50</v></c><c r="C1" t="str"><v>a &amp;&#13; b</v></c><c r="D1"/></row>\n<row r="2"/>'
    odd = '<row r="4"><!-- </row> --><c r="A4" t="inlineStr"><is><r><t>in </t></r><r><t>parts</t></r></is></c><c cm="1" r="B4"><v>007</v></c></row>'
    content = _workbook(plain + odd + plain.replace('r="1"', 'r="5"').replace('r="2"', 'r="6"'))
    first = (["0.5", None, "a &\r b", None], [False] * 4)
    expected = [(1, *first), (2, [], []), (4, ["in parts", "7"], [False] * 2), (5, *first), (6, [], [])]
    for size in (7, 1 << 16):
        monkeypatch.setattr(workbook, "PIECE_BYTES", size)
        assert list(decode_workbook(content)) == expected


def test_alike_rows_are_read_together_and_as_the_xml_parser_reads_them():
    numbers = ["7.0", "-0.0", "0.00001", "0.50", "1e16", "123456789012345678", "-12.25", "007", "16.82"]
    cells = ['<c r="A{0}"><v>{1}</v></c>', '<c r="C{0}" t="str"><v>a &amp; {1}</v></c>', '<c r="D{0}" t="s"><v>1</v></c>', '<c r="E{0}" t="inlineStr"><is><t></t></is></c>']
    sheet = "".join(
        f'<row r="{k}">{"".join(cell for i, cell in enumerate(cells) if k % 7 != i)}</row>'.format(k, numbers[k % len(numbers)]) for k in range(1, 301)
    )
    rows = workbook._Rows(["plain", "in parts"], [])
    assert len(rows.block(sheet)) == 300 and rows.different < 10
    parsed = list(decode_workbook(_workbook("<!-- left to the parser -->" + sheet)))
    assert list(decode_workbook(_workbook(sheet))) == parsed
    assert parsed[6] == (7, [None, None, "a & 007", "in parts", ""], [False] * 5)


def test_workers_decode_without_this_package(tmp_path):
    cloudpickle.register_pickle_by_value(workbook)
    shipped = tmp_path / "decoder"
    shipped.write_bytes(cloudpickle.dumps((decode_workbook, _workbook('<row><c r="B1"><v>5</v></c></row>'))))
    code = "import pickle, sys; decode, content = pickle.load(open(sys.argv[1], 'rb')); print(list(decode(content)))"
    done = subprocess.run([sys.executable, "-I", "-c", code, str(shipped)], capture_output=True, text=True, cwd=tmp_path)
    assert done.stdout.strip() == "[(1, [None, '5'], [False, False])]", done.stderr


def test_names_are_worked_out_for_header_rows_alone(spark):
    landed = []
    cells = [("a/t.xlsx", "t", row, ["Sales" if row == 1 else "1"], [False]) for row in range(1, 50)]
    rows, _ = sheet_rows(spark.createDataFrame(cells, CELLS_SCHEMA), land=lambda first: landed.append(first.collect()) or spark.createDataFrame(landed[0], first.schema))
    assert [row.cells for row in landed[0]] == [["Sales"]] and rows.count() == 48
