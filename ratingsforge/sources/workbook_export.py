"""Write sheets as XLSX workbooks, as they are published.

Rows keep their row numbers, and a workbook holds those that lie together in the table, up to
one Arrow batch, so none grows with the sheet and no row is moved; the workbooks of one source
file share a folder named like it. NULL and NaN are blank cells, and characters that XML cannot
carry are written with the format's ``_xHHHH_`` escape. The workbooks are rows of a table (path,
mtime, content), which any storage takes.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratingsforge.sources.sheets import published_header

_BAD_XML = re.compile("[\\x00-\\x08\\x0b-\\x1f\\ufffe\\uffff]|_x(?=[0-9A-Fa-f]{4}_)")


def _xml_text(text: str) -> str:
    """``text`` as it stands in a sheet: characters that XML cannot carry are written as escapes."""
    return _BAD_XML.sub(lambda m: "_x005F_x" if m.group(0) == "_x" else f"_x{ord(m.group(0)):04X}_", escape(text))


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/sharedStrings.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>'
)
_BOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'sharedStrings" Target="sharedStrings.xml"/></Relationships>'
)
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _by_value(values: pa.Array, xml: Callable[[int, str], str]) -> tuple[pa.Array, list[str]]:
    """``xml`` of each text's place among the distinct ones and of itself, and those."""
    coded = values.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    return pa.array([xml(i, text) for i, text in enumerate(distinct)], pa.string()).take(coded.indices), distinct


def _cells(letters: str, row: pa.Array, values: pa.Array, strings: list[str]) -> list[str | pa.Array]:
    """The XML of one column's cells, in parts to be joined, null where they are blank. Texts of a
    text column are added to ``strings``, to which its cells refer."""
    if not pa.types.is_struct(values.type):
        first = len(strings)
        rest, distinct = _by_value(values, lambda i, _: f'" t="s"><v>{first + i}</v></c>')
        strings += distinct
    else:
        number, text = (pc.struct_field(values, name) for name in ("num", "txt"))
        number = pc.if_else(pc.is_nan(number), None, number).cast(pa.string())
        rest = pc.binary_join_element_wise('"><v>', number, "</v></c>", "")
        if text.null_count < len(text):
            inline, _ = _by_value(text, lambda _, t: f'" t="inlineStr"><is><t xml:space="preserve">{_xml_text(t)}</t></is></c>')
            rest = pc.coalesce(inline, rest)
    parts = [f'<c r="{letters}', row, rest]
    return [pc.binary_join_element_wise(*parts, "")] if rest.null_count else parts


def workbook(sheet: str, header_row: int, rows: pa.Table) -> bytes:
    """An XLSX file with ``rows`` of one source file on ``sheet``."""
    rows = rows.sort_by("SRC_ROW").combine_chunks()
    columns = {n: rows[n].combine_chunks() for n in rows.column_names if not n.startswith("SRC_")}
    strings = [published_header(n) for n in columns]
    header = "".join(f'<c r="{_col_name(i)}{header_row}" t="s"><v>{i}</v></c>' for i in range(len(columns)))
    number = rows["SRC_ROW"].combine_chunks().cast(pa.string())
    cells = [part for i, c in enumerate(columns.values()) if c.null_count < len(c) for part in _cells(_col_name(i), number, c, strings)]
    lines = pc.binary_join_element_wise('<row r="', number, '">', *cells, "</row>", "", null_handling="skip")
    data = b"".join(lines.cast(pa.binary()).to_pylist())
    modified = rows["SRC_MODIFIED_AT"][0].as_py().isoformat()
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/_rels/workbook.xml.rels", _BOOK_RELS)
        zf.writestr("docProps/core.xml",
                    '<?xml version="1.0" encoding="UTF-8"?><cp:coreProperties '
                    'xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
                    f'xmlns:dcterms="http://purl.org/dc/terms/"><dcterms:modified>{modified}Z</dcterms:modified></cp:coreProperties>')
        zf.writestr("xl/workbook.xml",
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_MAIN}" xmlns:r="{_REL}">'
                    f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        start = f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_MAIN}"><sheetData><row r="{header_row}">{header}</row>'
        zf.writestr("xl/worksheets/sheet1.xml", start.encode() + data + b"</sheetData></worksheet>")
        items = "".join(f'<si><t xml:space="preserve">{_xml_text(s)}</t></si>' for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><sst xmlns="{_MAIN}">{items}</sst>')
    return out.getvalue()


def as_workbooks(table: DataFrame, sheet: str, header_row: int) -> DataFrame:
    """All rows of a raw table as workbooks: (path, mtime, content)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        n = 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for source in rows.group_by(["SRC_FILE", "SRC_MODIFIED_AT"]).aggregate([]).to_pylist():
                name, modified = source["SRC_FILE"], source["SRC_MODIFIED_AT"]
                own = rows.filter((pc.field("SRC_FILE") == name) & (pc.field("SRC_MODIFIED_AT") == pa.scalar(modified, pa.timestamp("us"))))
                yield pa.RecordBatch.from_pydict(
                    {"path": [f"{name}/{task:06d}-{n:06d}.xlsx"], "mtime": pa.array([modified], pa.timestamp("us")),
                     "content": [workbook(sheet, header_row, own)]}
                )
                n += 1

    return table.mapInArrow(write, "path string, mtime timestamp_ntz, content binary")
