"""The workbook reader on a small workbook written here, byte by byte, with
the cell kinds a spreadsheet program writes: shared and inline strings, rich
text, numbers, booleans, error cells, escaped characters, cells without a
reference and a header on the second row."""

import io
import os
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.sources.sheets import CELL, DETAIL_SCHEMA, RawSheets, published_header
from ratingsforge.sources.workbook_export import as_workbooks, workbook
from ratingsforge.sources.workbooks import _listed_cells, _plain_cells, column_index, read_workbooks, sheet_rows, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"

# The workbook, its codes and its texts are made up for the test.
SHEET = f"""<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="{MAIN}"><sheetData>
<row r="1"><c r="A1" t="s"><v>5</v></c></row>
<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c><c r="D2" t="s"><v>3</v></c></row>
<row r="3"><c r="A3"><v>417</v></c><c r="B3" t="inlineStr"><is><t xml:space="preserve"> 45.2 % </t></is></c><c r="C3"><v>0.452</v></c><c r="D3" t="s"><v>4</v></c></row>
<row r="5"><c r="A5" t="s"><v>6</v></c><c r="C5" t="e"><v>#N/A</v></c><c r="D5" t="b"><v>1</v></c></row>
<row><c t="inlineStr"><is><t>0000418</t></is></c><c t="inlineStr"><is><t>tab_x0009_here</t></is></c></row>
<row r="7"></row>
<row r="8"><c r="AA8"><v>1</v></c><c r="A8" t="str"><v>0000419</v></c></row>
</sheetData></worksheet>"""

STRINGS = f"""<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="{MAIN}"><si><t>CODE</t></si><si><t>PCT</t></si><si><t>SHARE</t></si>
<si><r><t>NO</t></r><r><t>TE</t></r></si><si><t>rich &amp; plain</t></si><si><t>Made-up title row</t></si>
<si><t>0000420</t></si></sst>"""


def _workbook(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                    f'<sheet name="Other" sheetId="1" r:id="rId9"/><sheet name="Data" sheetId="2" r:id="rId3"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                    '<Relationship Id="rId3" Type="worksheet" Target="worksheets/sheet7.xml"/>'
                    '<Relationship Id="rId9" Type="worksheet" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", STRINGS)
        zf.writestr("xl/worksheets/sheet7.xml", SHEET)
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')


def test_column_index():
    assert [column_index(r) for r in ("A1", "Z9", "AA8", "AZ1", "BA1")] == [0, 25, 26, 51, 52]


def test_reads_typed_cells_by_header(spark, scratch):
    os.makedirs(f"{scratch}/books/2024")
    _workbook(f"{scratch}/books/2024/results.xlsx")
    schema = T.StructType([
        T.StructField("CODE", T.StringType()), T.StructField("PCT", CELL), T.StructField("SHARE", CELL),
        T.StructField("NOTE", T.StringType()), T.StructField("ABSENT", T.StringType()),
    ])
    rows = read_workbooks(spark, f"{scratch}/books", "Data", schema, header_row=2).orderBy("SRC_ROW").collect()
    assert [r.SRC_ROW for r in rows] == [3, 5, 6, 8]
    assert {r.SRC_FILE for r in rows} == {"results.xlsx"}
    r3, r5, r6, r8 = rows
    assert (r3.CODE, r3.PCT.txt, r3.PCT.num, r3.SHARE.num, r3.NOTE) == ("417", " 45.2 % ", None, 0.452, "rich & plain")
    assert r5.CODE == "0000420" and r5.PCT is None and r5.SHARE.num != r5.SHARE.num and r5.NOTE == "1"
    assert (r6.CODE, r6.PCT.txt) == ("0000418", "tab\there")
    assert r8.CODE == "0000419" and r8.ABSENT is None


def test_exported_sheets_read_back(spark, data_root):
    """Every row and cell of a sheet survives the way through workbooks; NaN comes back blank."""
    detail = RawSheets.from_dir(spark, f"{data_root}/odd").detail
    files = as_workbooks(detail, "INDICATOR_DETAIL", 1)
    columns = T.StructType([f for f in DETAIL_SCHEMA.fields if not f.name.startswith("SRC_")])
    got = workbook_rows(files, "INDICATOR_DETAIL", columns, 1, published_header)
    blank = [F.when(F.isnan(F.col(f"{f.name}.num")), F.lit(None)).otherwise(F.col(f.name)).alias(f.name) if f.dataType == CELL else f.name for f in DETAIL_SCHEMA]
    want = detail.select(*blank)
    assert got.schema == detail.schema and files.count() > 1
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_cells_of_every_kind_read_back():
    """Texts with markup, escapes and control characters, in text columns and in typed cells (made up for the test)."""
    texts = ["a & b <c>", "_x0041_", "tab\there", "bell\x07", "", None, "a & b <c>"]
    numbers = [None, 1.5, float("nan"), None, -7.0, 1e-9, None]
    typed = [{"num": n, "txt": None} for n in numbers]
    mixed = [{"num": None, "txt": t} if n is None else {"num": n, "txt": None} for n, t in zip(numbers, texts)]
    cell = pa.struct([("num", pa.float64()), ("txt", pa.string())])
    rows = pa.table({
        "SRC_FILE": ["made_up.xlsx"] * 7, "SRC_ROW": pa.array(range(2, 9), pa.int64()),
        "SRC_MODIFIED_AT": pa.array([0] * 7, pa.timestamp("us")), "NAME": texts, "FULL": ["x"] * 7,
        "TYPED": pa.array(typed, cell), "MIXED": pa.array(mixed, cell),
    })
    with zipfile.ZipFile(io.BytesIO(workbook("Data", 1, rows))) as zf:
        got = dict(sheet_rows(zf, "Data"))
    for i, (text, number) in enumerate(zip(texts, numbers)):
        want = {0: (None, text), 1: (None, "x"), 2: (number, None), 3: (None, text) if number is None else (number, None)}
        assert got[i + 2] == {c: v for c, v in want.items() if v != (None, None) and v[0] == v[0]}


def test_export_moves_no_rows(spark, data_root, capsys):
    """Each task writes the rows that it reads, so that the sheet is not shuffled."""
    as_workbooks(RawSheets.from_dir(spark, f"{data_root}/odd").detail, "INDICATOR_DETAIL", 1).explain()
    assert "Exchange" not in capsys.readouterr().out


# Made up for the test: rows as spreadsheet programs write them, one of them twice.
PLAIN_ROWS = """<row r="2" spans="1:4" ht="15"><c r="A2" s="3" t="s"><v>3</v></c><c r="B2" s="1"/><c r="C2" s="12"><v>4.5E-2</v></c></row>
<row r="3"/><row r="4"><c r="A4"></c></row>
<row r="5"><c r="A5" t="inlineStr"><is><t xml:space="preserve"></t></is></c><c r="B5" t="inlineStr"><is><t>a &amp;lt; b&#233;_x0009_</t></is></c>
<c r="C5" t="str"><v>x &lt; _x0009_</v></c><c r="D5" t="str"><v></v></c><c r="AB5" t="b"><v>1</v></c></row>
<row r="6"><c r="B6" t="n"><v>-7</v></c><c r="ABC6" t="s"><v>4</v></c></row><row r="6"><c r="B6" t="n"><v>-7</v></c><c r="ABC6" t="s"><v>4</v></c></row>"""


def test_cells_located_at_once_equal_parsed_ones(tmp_path):
    _workbook(tmp_path / "plain.xlsx")
    with zipfile.ZipFile(tmp_path / "plain.xlsx") as zf:
        parts = {n: zf.read(n) for n in zf.namelist()}
    parts["xl/worksheets/sheet7.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{PLAIN_ROWS}</sheetData></worksheet>'.encode()
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as zf:
        for name, part in parts.items():
            zf.writestr(name, part)
    with zipfile.ZipFile(book) as zf:
        want = _listed_cells(list(sheet_rows(zf, "Data")))
    got = _plain_cells(PLAIN_ROWS.encode(), pa.array(["CODE", "PCT", "SHARE", "NOTE", "rich & plain"]))
    for a, b in zip(got, want):
        assert a.tolist() == b.tolist()
    assert got.numbers.tolist() == [2, 5, 6, 6]


def test_unusual_cells_are_left_to_the_parser():
    for cell in ("<c r='A1'><v>1</v></c>", '<c r="A1" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', '<c t="s" r="A1"><v>0</v></c>',
                 '<c r="A1" t="s" s="1"><v>0</v></c>', '<c r="A1"><!-- 2 --><v>1</v></c>', "<c><v>1</v></c>", '<c r="A1"><f>1+1</f><v>2</v></c>'):
        assert _plain_cells(f'<row r="1">{cell}</row>'.encode(), pa.array(["text"])) is None
