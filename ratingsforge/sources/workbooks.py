"""Read named sheets of many XLSX workbooks on the executors.

A workbook arrives as a row with its path and content, as Spark's ``binaryFile``
source delivers files. Each is parsed in a Python worker by ``mapInArrow``, which walks
the sheet XML as a stream and yields Arrow batches of at most ``batch_rows`` rows, so
a worker holds one compressed workbook plus a few rows at a time. Cells in the form that
spreadsheet programs write are located many at once; a sheet with anything else goes on in an
XML parser from there. A workbook cannot be
split, so the read parallelizes over workbooks. A large sheet is therefore best
delivered in parts: the workbooks in a folder that is itself named like a workbook
(``results.xlsx/part-1.xlsx``) hold the rows of that one.

Every output row carries ``SRC_FILE`` (the workbook's name), ``SRC_ROW`` (the sheet's
row number, counting from 1 at the top of the sheet) and ``SRC_MODIFIED_AT`` (the
modification time that the workbook states, else that of its file), followed by the
declared columns, matched to the header row by name:

* a ``struct<num: double, txt: string>`` column receives the cell as typed:
  a number in ``num`` (an error cell such as ``#N/A`` gives NaN), text in
  ``txt``, and a blank cell as NULL;
* a string column receives text, with a number written without a trailing
  ``.0`` (a code typed as the number 417 reads as ``'417'``);
* a numeric column receives the number, or NULL for text.

Rows with no value in any cell are skipped; a declared column missing from
the header reads as NULL. A workbook without the sheet has no rows.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import iterparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SOURCE_FIELDS = [
    T.StructField("SRC_FILE", T.StringType()),
    T.StructField("SRC_ROW", T.LongType()),
    T.StructField("SRC_MODIFIED_AT", T.TimestampNTZType()),
]


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``'AB12'``."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


_DIGITS = "0123456789"


# Characters that XML cannot carry are written as ``_xHHHH_`` (``_x005F_``
# stands for an underscore that starts such a sequence).
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text_of(elem) -> str:
    """All ``<t>`` text below a string item (plain or rich text), unescaped."""
    text = "".join(t.text or "" for t in elem.iter(f"{MAIN_NS}t"))
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _modified(zf: zipfile.ZipFile) -> dt.datetime | None:
    """The modification time in the workbook's properties, in UTC."""
    if "docProps/core.xml" not in zf.namelist():
        return None
    for _, el in iterparse(io.BytesIO(zf.read("docProps/core.xml"))):
        if el.tag == "{http://purl.org/dc/terms/}modified" and el.text:
            stated = dt.datetime.fromisoformat(el.text.strip())
            return stated.astimezone(dt.timezone.utc).replace(tzinfo=None) if stated.tzinfo else stated
    return None


def _workbook_name(path: str) -> str:
    """The file's name, or that of the folder whose parts it belongs to."""
    above, name = posixpath.split(path)
    folder = posixpath.basename(above)
    return folder if folder.lower().endswith(".xlsx") else name


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = zf.read("xl/workbook.xml")
    rel_id = None
    for _, el in iterparse(io.BytesIO(book)):
        if el.tag == f"{MAIN_NS}sheet" and el.get("name") == sheet:
            rel_id = el.get(f"{REL_NS}id")
            break
    if rel_id is None:
        return None
    for _, el in iterparse(io.BytesIO(zf.read("xl/_rels/workbook.xml.rels"))):
        if el.tag == f"{PKG_REL_NS}Relationship" and el.get("Id") == rel_id:
            target = el.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(f"sheet {sheet!r} has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{MAIN_NS}si":
                out.append(_text_of(el))
                el.clear()
    return out


_V, _IS = f"{MAIN_NS}v", f"{MAIN_NS}is"


def _cell_value(el, strings: list[str]):
    """(number, text) of a ``<c>`` element; (None, None) when it is blank."""
    kind = el.get("t", "n")
    v = is_el = None
    for child in el:
        if child.tag == _V:
            v = child.text
        elif child.tag == _IS:
            is_el = child
    if kind == "inlineStr":
        return (None, _text_of(is_el)) if is_el is not None else (None, None)
    if v is None:
        return None, None
    if kind == "n":
        return float(v), None
    if kind == "s":
        return None, strings[int(v)]
    if kind in ("str", "d"):
        return None, v
    if kind == "e":
        return float("nan"), None
    if kind == "b":
        return float(v == "1"), None
    return float(v), None


def sheet_rows(zf: zipfile.ZipFile, sheet: str) -> Iterator[tuple[int, dict[int, tuple]]]:
    """(row number, {column index: (number, text)}) for each row of ``sheet``
    that has at least one non-blank cell."""
    path = _sheet_path(zf, sheet)
    if path is None:
        return
    strings = _shared_strings(zf)
    with zf.open(path) as fh:
        row_tag, cell_tag = f"{MAIN_NS}row", f"{MAIN_NS}c"
        columns: dict[str, int] = {}
        row_no = 0
        for _, el in iterparse(fh):
            if el.tag != row_tag:
                continue
            r = el.get("r")
            row_no = int(r) if r else row_no + 1
            cells, col = {}, -1
            for c in el.iter(cell_tag):
                ref = c.get("r")
                if ref:
                    letters = ref.rstrip(_DIGITS)
                    col = columns.get(letters)
                    if col is None:
                        col = columns[letters] = column_index(letters)
                else:
                    col += 1
                value = _cell_value(c, strings)
                if value != (None, None):
                    cells[col] = value
            el.clear()
            if cells:
                yield row_no, cells


def _as_text(value: tuple):
    num, txt = value
    if txt is not None:
        return txt
    if num is None or num != num:
        return None
    return str(int(num)) if num.is_integer() else repr(num)


class Cells(NamedTuple):
    """Rows of a sheet that have a value, and their non-blank cells."""

    numbers: np.ndarray  # of the rows
    row: np.ndarray  # per cell: the place of its row in ``numbers``
    column: np.ndarray
    num: pa.Array
    txt: pa.Array


_ENTITY = re.compile("&(?:#x([0-9A-Fa-f]+)|#([0-9]+)|(amp|lt|gt|quot|apos));")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_PART_BYTES = 1 << 22


def _replaced(texts: pa.Array, mark: str, pattern: re.Pattern, by: Callable[[re.Match], str]) -> pa.Array:
    """``texts`` with ``pattern`` replaced in those that contain ``mark``."""
    marked = pc.match_substring(texts, mark)
    if not pc.any(marked).as_py():
        return texts
    return pc.replace_with_mask(texts, marked, pa.array([pattern.sub(by, t) for t in texts.filter(marked).to_pylist()], pa.string()))


def _character(m: re.Match) -> str:
    return _NAMED[m[3]] if m[3] else chr(int(m[1], 16) if m[1] else int(m[2]))


def _slices(data: bytes, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts of ``data`` from each ``start`` to its ``end``, in rising order."""
    ends = np.empty(2 * len(start) + 1, np.int32)
    ends[:-1:2], ends[1::2], ends[-1] = start, end, len(data)
    every = pa.Array.from_buffers(pa.binary(), 2 * len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return every.take(pa.array(np.arange(0, 2 * len(start), 2))).cast(pa.string())


def _plain_cells(part: bytes, strings: pa.Array) -> Cells | None:
    """The cells of whole rows of sheet XML; None if some are in an unusual form."""
    x = np.frombuffer(part, np.uint8)
    opens, closes = np.flatnonzero(x == ord("<")), np.flatnonzero(x == ord(">"))
    if b"\r" in part or len(opens) != len(closes):
        return None

    def are(at: np.ndarray, text: str) -> np.ndarray:
        """Whether ``text`` stands at each place."""
        found = x.take(at) == ord(text[0])
        for i, ch in enumerate(text[1:], 1):
            found &= x[i:].take(at) == ord(ch)
        return found

    def among(kinds: str) -> np.ndarray:
        """Whether each value's cell is of one of these types."""
        listed = np.zeros(256, bool)
        listed[[ord(k) for k in kinds]] = True
        return listed.take(kind)

    # Tags by their first letter. The values of a cell are in its only v or t.
    letter = x[1:].take(opens)
    rows, cells = np.flatnonzero(letter == ord("r")), np.flatnonzero(letter == ord("c"))
    values = np.flatnonzero((letter == ord("v")) | (letter == ord("t")))
    known = len(rows) + len(cells) + len(values) + np.count_nonzero(letter == ord("/")) + np.count_nonzero(letter == ord("i"))
    row_at, cell_at, value_at = opens[rows], opens[cells], opens[values]
    if known != len(opens) or not (are(row_at, '<row r="').all() and are(cell_at, '<c r="').all()):
        return None
    owner = np.searchsorted(cells, values) - 1
    if (np.diff(owner) == 0).any():
        return None

    # The type is the last attribute of a cell, if it has one.
    last = closes[cells] - 1
    last -= x.take(last) == ord("/")
    short, text, inline = are(last - 5, ' t="'), are(last - 7, ' t="str"'), are(last - 13, ' t="inlineStr"')
    if part.count(b' t="') != np.count_nonzero(short) + np.count_nonzero(text) + np.count_nonzero(inline):
        return None
    kind = np.where(short, x.take(last - 1), np.uint8(ord("n")))
    kind[text], kind[inline] = ord("d"), ord("i")
    start, end = closes[values] + 1, opens[np.minimum(values + 1, len(opens) - 1)]
    is_t = letter.take(values) == ord("t")
    kind = kind[owner]
    filled = np.where(kind == ord("i"), is_t, ~is_t & (end > start))  # an empty text is a value
    if not among("nsdbei").all() or (start > end).any():
        return None
    owner, kind, start, end = owner[filled], kind[filled], start[filled], end[filled]

    at = cell_at[owner] + len('<c r="')
    column = np.zeros(len(at), np.int64)
    more = np.ones(len(at), bool)
    for i in range(3):
        char = x[i:].take(at)
        more &= char >= ord("A")
        column = np.where(more, column * 26 + char - (ord("A") - 1), column)
    value = _slices(part, start, end)
    if b"&" in part:
        value = _replaced(value, "&", _ENTITY, _character)
    none = pa.scalar(None, pa.string())
    txt = pc.if_else(pa.array(among("id")), value, none)
    if b"_x" in part:
        txt = pc.if_else(pa.array(among("i")), _replaced(txt, "_x", _ESCAPED, lambda m: chr(int(m[1], 16))), txt)
    try:
        if (kind == ord("s")).any():
            txt = pc.coalesce(txt, strings.take(pc.if_else(pa.array(among("s")), value, none).cast(pa.int64())))
        number = pc.if_else(pa.array(among("nb")), value, none).cast(pa.float64())
        start = row_at + len('<row r="')
        end = np.array([part.index(b'"', at) for at in start.tolist()], np.int64)
        row_number = _slices(part, start, end).cast(pa.int64()).to_numpy()
    except pa.ArrowInvalid:
        return None
    num = pc.if_else(pa.array(among("e")), float("nan"), number)
    kept, row = np.unique(np.searchsorted(row_at, at) - 1, return_inverse=True)
    return Cells(row_number[kept], row, column - 1, num, txt)


def _listed_cells(rows: list[tuple[int, dict[int, tuple]]]) -> Cells:
    cells = [(i, column, *value) for i, (_, found) in enumerate(rows) for column, value in found.items()]
    row, column, num, txt = zip(*cells)
    return Cells(np.array([n for n, _ in rows]), np.array(row), np.array(column), pa.array(num, pa.float64()), pa.array(txt, pa.string()))


def _is_plain(head: bytes) -> bool:
    """Whether the elements after the start of a sheet's XML have no prefix."""
    main = MAIN_NS[1:-1].encode()
    encoding = re.search(rb"encoding=.([\w-]+)", head)
    return head.count(main) == 1 and b'xmlns="' + main + b'"' in head and b"<!" not in head and (not encoding or encoding[1].upper() == b"UTF-8")


def _sheet_cells(zf: zipfile.ZipFile, sheet: str, batch_rows: int) -> Iterator[Cells]:
    """The cells of ``sheet`` by some rows at a time."""
    path = _sheet_path(zf, sheet)
    if path is None:
        return
    done = 0
    strings = pa.array(_shared_strings(zf), pa.string())
    with zf.open(path) as fh:
        rest = fh.read(_PART_BYTES)
        head, found, rest = rest.partition(b"<sheetData>")
        plain = bool(found) and _is_plain(head)
        while plain:
            end = rest.rfind(b"</row>") + len(b"</row>")
            if end >= len(b"</row>"):
                cells = _plain_cells(rest[:end], strings)
                if cells is None:
                    break
                done += len(cells.numbers)
                yield cells
                rest = rest[end:]
            more = fh.read(_PART_BYTES)
            if not more:
                return
            rest += more
    rows = islice(sheet_rows(zf, sheet), done, None)
    while some := list(islice(rows, batch_rows)):
        yield _listed_cells(some)


def _column(cells: Cells, position: int | None, dtype: T.DataType) -> pa.Array:
    """The values of one column, one per row of ``cells``."""
    at = np.full(len(cells.numbers), -1)
    if position is not None:
        own = np.flatnonzero(cells.column == position)
        at[cells.row[own]] = own
    blank = at < 0
    places = pa.array(at, mask=blank)
    num, txt = cells.num.take(places), cells.txt.take(places)
    if isinstance(dtype, T.StructType):
        return pa.StructArray.from_arrays([num, txt], ["num", "txt"], mask=pa.array(blank))
    if isinstance(dtype, T.StringType):
        if num.null_count == len(num):
            return txt
        return pc.coalesce(txt, pa.array([_as_text((n, None)) for n in num.to_pylist()], pa.string()))
    if isinstance(dtype, T.IntegralType):
        return pa.array([None if n is None or n != n else int(n) for n in num.to_pylist()], _arrow_type(dtype))
    return num


def _header(cells: dict[int, tuple]) -> dict[str, int]:
    return {(_as_text(v) or "").strip(): i for i, v in cells.items()}


def _batches(files: Iterator[pa.RecordBatch], sheet: str, header_row: int, schema: T.StructType, headers: list[str],
             arrow_schema: pa.Schema, batch_rows: int) -> Iterator[pa.RecordBatch]:
    for files_batch in files:
        for path, mtime, content in zip(*(files_batch.column(i) for i in range(3))):
            name = _workbook_name(path.as_py())
            positions: list[int | None] | None = None
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                modified = _modified(zf) or mtime.as_py()
                for cells in _sheet_cells(zf, sheet, batch_rows):
                    if positions is None:
                        top = np.flatnonzero(cells.numbers[cells.row] == header_row)
                        if len(top):
                            values = zip(cells.num.take(top).to_pylist(), cells.txt.take(top).to_pylist())
                            header = _header(dict(zip(cells.column[top].tolist(), values)))
                            positions = [header.get(h) for h in headers]
                        elif (cells.numbers > header_row).any():
                            raise ValueError(f"{name}: no header on row {header_row} of {sheet!r}")
                        else:
                            continue
                    n = len(cells.numbers)
                    source = [pa.array([name] * n, pa.string()), pa.array(cells.numbers, pa.int64()), pa.array([modified] * n, pa.timestamp("us"))]
                    values = [_column(cells, position, f.dataType) for position, f in zip(positions, schema.fields)]
                    rows = pa.Table.from_arrays([*source, *values], schema=arrow_schema)
                    yield from rows.filter(pc.field("SRC_ROW") > header_row).to_batches(max_chunksize=batch_rows)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dtype.fields])
    return {
        T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us"),
    }[type(dtype)]


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every ``.xlsx`` file under ``path``: (path, mtime, content)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("mtime"), "content")


def workbook_rows(
    files: DataFrame, sheet: str, schema: T.StructType, header_row: int = 1,
    header_of: Callable[[str], str] = str, batch_rows: int = 10_000,
) -> DataFrame:
    """Rows of ``sheet`` in every workbook of ``files`` (path, mtime, content) with
    the declared ``schema``; source columns are added in front. ``header_of`` gives the
    header under which a column is published."""
    out_schema = T.StructType(SOURCE_FIELDS + list(schema.fields))
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])
    headers = [header_of(f.name) for f in schema.fields]
    return files.select("path", "mtime", "content").mapInArrow(
        lambda it: _batches(it, sheet, header_row, schema, headers, arrow_schema, batch_rows), out_schema
    )


def sheet_headers(files: DataFrame, sheet: str, header_row: int = 1) -> list[str]:
    """The distinct headers of ``sheet`` over all workbooks, sorted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[str] = set()
            for content in batch.column(0).to_pylist():
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    found |= next((set(_header(cells)) for row_no, cells in sheet_rows(zf, sheet) if row_no == header_row), set())
            yield pa.RecordBatch.from_pydict({"header": sorted(found)}, schema=pa.schema([("header", pa.string())]))

    return sorted(r.header for r in files.select("content").mapInArrow(read, "header string").distinct().collect())


def read_workbooks(
    spark: SparkSession, path: str, sheet: str, schema: T.StructType, header_row: int = 1, batch_rows: int = 10_000
) -> DataFrame:
    """Rows of ``sheet`` in every ``.xlsx`` file under ``path``, see :func:`workbook_rows`."""
    return workbook_rows(workbook_files(spark, path), sheet, schema, header_row, batch_rows=batch_rows)
