"""Spreadsheet workbooks (.xlsx) as a distributed source.

A folder of workbooks becomes one table. Spark lists and reads the files
(``binaryFile``), and each file is decoded inside an executor with the
standard library (``zipfile`` + ``xml.etree``), so only the schema ever
touches the driver. A workbook cannot be split, so parallelism is per file.
Blocks of plain rows become typed columns at once; all others go through the
XML parser cell by cell, with the same result.

Cells are converted by the declared schema: numbers to BIGINT/DOUBLE, date
serials to DATE, text exactly as stored (no trimming), empty cells to NULL.
A sheet whose header row differs from the declared column names, or that has
cells beyond them, fails the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

EXCEL_EPOCH = dt.datetime(1899, 12, 30)  # day 0 of the 1900 date system (as corrected by Excel)

_EPOCH_DAYS = (dt.datetime(1970, 1, 1) - EXCEL_EPOCH).days

# Sheet XML that is turned into columns at a time.
BLOCK_BYTES = 2 << 20

_FIRST_ROW = re.compile(
    rb'((?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?[^<>]*\?>)?\s*<worksheet (?=[^<>]*\bxmlns="' + MAIN_NS.encode()
    + rb'")[^<>]*>(?:(?!<!|<sheetData).)*<sheetData>\s*)(<row[ >](?:(?!<!|</row>).)*</row>)', re.DOTALL)
_SHEET_END = b"</sheetData></worksheet>"

_PLAIN_ATTRIBUTES = re.compile(r'(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?')
_LETTERS = re.compile(r"[A-Z]{1,3}")
_WHOLE_NUMBER = re.compile(r"[+-]?[0-9]+")
# Sheets store carriage returns and other control characters as _x000D_, and a literal underscore
# before such a code as _x005F_.
_ESCAPED = re.compile(r"_x(00[0-7][0-9A-Fa-f])_")


class SheetHeaderMismatch(ValueError):
    """A sheet's header row does not name the declared columns, or a row has cells beyond it."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


@lru_cache(maxsize=None)
def _cell_column(letters: str) -> int | None:
    """Zero-based column of a cell reference, or None when the cell has none."""
    if not _LETTERS.fullmatch(letters):
        return None
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    # Shared and inline strings may be split into rich-text runs.
    text = "".join(t.text or "" for t in node.iter(_q("t")))
    return _ESCAPED.sub(lambda code: chr(int(code[1], 16)), text)


def _number(text: str) -> int | float:
    # Whole numbers stay integers: a float would round those above 2^53.
    return int(text) if _WHOLE_NUMBER.fullmatch(text.strip()) else float(text)


@lru_cache(maxsize=10_000)
def _moment(text: str) -> dt.datetime:
    return EXCEL_EPOCH + dt.timedelta(days=_number(text))


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = workbook.find(_q("sheets"))
    chosen = None
    for s in sheets:
        if sheet is None or s.get("name") == sheet:
            chosen = s
            break
    if chosen is None:
        raise KeyError(f"workbook has no sheet named {sheet!r}")
    rel_id = chosen.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise KeyError(f"sheet relation {rel_id!r} not found")


def _date_styles(z: zipfile.ZipFile) -> set[str]:
    """Indexes of cell formats that display dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = styles.find(_q("numFmts"))
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    builtin_dates = set(range(14, 23)) | {45, 46, 47}
    out = set()
    xfs = styles.find(_q("cellXfs"))
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in builtin_dates or (code and re.search(r"[dy]|m{3,}", code)):
            out.add(str(i))
    return out


def _shared_texts(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml"))]


def _parsed_rows(fh: BinaryIO, shared: list[str], dates: set[str]) -> Iterator[list]:
    """Rows of sheet XML as lists of Python values (str, int, float, bool, datetime, None)."""
    row_tag, cell_tag, value_tag, text_tag = _q("row"), _q("c"), _q("v"), _q("is")
    for _, row in ET.iterparse(fh):
        if row.tag != row_tag:
            continue
        values: list = []
        for cell in row:
            if cell.tag != cell_tag:
                continue
            kind = cell.get("t", "n")
            v = cell.find(value_tag)
            raw = v.text if v is not None else None
            if kind == "inlineStr":
                node = cell.find(text_tag)
                value = _text_of(node) if node is not None else None
            elif raw is None or kind == "e":
                value = None
            elif kind == "n":
                value = _moment(raw) if cell.get("s", "0") in dates else _number(raw)
            elif kind == "s":
                value = shared[int(raw)]
            elif kind == "str":
                value = raw
            elif kind == "b":
                value = raw == "1"
            else:
                value = _number(raw)
            col = _cell_column(cell.get("r", "").rstrip("0123456789"))
            if col is None or col == len(values):
                values.append(value)
            else:
                values += [None] * (col + 1 - len(values))
                values[col] = value
        yield values
        row.clear()


def _letters_of(column: int) -> str:
    return (_letters_of(column // 26 - 1) if column >= 26 else "") + chr(65 + column % 26)


@lru_cache(maxsize=100)
def _plain_row(width: int) -> re.Pattern:
    """A row of plain cells in order. Groups: the row, then attributes, value and inline text of each cell."""
    cells = "".join(f'(?:<c r="{_letters_of(i)}[0-9]+"([^<>/]*)>(?:<v>([0-9.eE+-]+)</v>|<is><t(?: xml:space="preserve")?>([^<&]+)</t></is>)</c>)?'
                    for i in range(width))
    return re.compile(f"(<row(?: [^<>]*[^<>/])?>{cells}</row>)")


def _plain_column(attributes: tuple, numbers: tuple, texts: tuple, field: StructField, target: pa.DataType,
                  shared: pa.Array, dates: set[str]) -> pa.Array | None:
    """The typed column of plain cells, or None where values need a closer look."""
    found = [_PLAIN_ATTRIBUTES.fullmatch(a) for a in set(attributes)]
    if not all(found):
        return None
    kinds, dated = {m[2] or "n" for m in found if m[0]}, any((m[1] or "0") in dates for m in found)
    kind = type(field.dataType)
    if kind is StringType:
        if any((n or t) and not a for a, n, t in zip(attributes, numbers, texts)):
            return None
        if kinds <= {"inlineStr"} and not any(numbers):
            return pa.array([t or None for t in texts], target)
        if kinds == {"s"} and not any(texts):
            return shared.take(pa.array([n or None for n in numbers], pa.string()).cast(pa.int64())).cast(target)
        return None
    if not kinds <= {"n"} or any(texts):
        return None
    values = pa.array([n or None for n in numbers], pa.string())
    if kind is DateType:
        return pc.subtract(values.cast(pa.int32()), pa.scalar(_EPOCH_DAYS, pa.int32())).cast(pa.date32())
    return values.cast(target) if kind in (LongType, IntegerType, DoubleType) and not dated else None


def _plain_columns(block: str, fields: list[StructField], schema: pa.Schema, shared: pa.Array, dates: set[str]) -> pa.RecordBatch | None:
    """Whole rows of sheet XML as typed columns, or None unless they are plain throughout."""
    if "\r" in block or "_x" in block:
        return None
    rows = _plain_row(len(fields)).findall(block)
    if not rows or sum(len(row[0]) for row in rows) != len(block):
        return None
    groups, columns = list(zip(*rows)), []
    for i, (field, target) in enumerate(zip(fields, schema)):
        try:
            column = _plain_column(*groups[3 * i + 1:3 * i + 4], field, target.type, shared, dates)
        except pa.ArrowException:  # such as 12.0 where a whole number is declared
            return None
        if column is None:
            return None
        columns.append(column)
    # Rows without any cell do not count.
    if all(column.null_count for column in columns) and pc.any(reduce(pc.and_, [column.is_null() for column in columns])).as_py():
        return None
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _row_blocks(fh: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """A sheet's XML in blocks of whole rows, each with the XML to put before and after it for parsing.

    The header row has a block of its own, and so has what follows the last row. A sheet written in an unusual way is
    one block, with nothing before it.
    """
    start, rest = b"", b""
    while data := fh.read(BLOCK_BYTES):
        rest += data
        if not start:
            first = _FIRST_ROW.match(rest)
            if first is None:
                continue
            start, rest = first[1], rest[first.end():]
            yield start, first[2], _SHEET_END
        end = rest.rfind(b"</row>") + 6
        if end > 5 and b"<!" not in rest:  # a comment may hold anything
            yield start, rest[:end], _SHEET_END
            rest = rest[end:]
    yield start, rest, b""


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if isinstance(value, float):
            return str(int(value)) if value.is_integer() else repr(value)
        if isinstance(value, dt.datetime):
            return value.isoformat(sep=" ")
        return str(value)
    if isinstance(dtype, (LongType, IntegerType)):
        if isinstance(value, str):
            value = _number(value) if value.strip() else None
            if value is None:
                return None
        if isinstance(value, dt.datetime):
            raise ValueError(f"date cell where a number is declared: {value}")
        return int(value)
    if isinstance(dtype, DoubleType):
        return float(value) if not isinstance(value, str) or value.strip() else None
    if isinstance(dtype, DateType):
        if isinstance(value, dt.datetime):
            return value.date()
        if isinstance(value, (int, float)):
            return (EXCEL_EPOCH + dt.timedelta(days=value)).date()
        return dt.date.fromisoformat(value.strip()[:10])
    if isinstance(dtype, TimestampType):
        if isinstance(value, (int, float)):
            return EXCEL_EPOCH + dt.timedelta(days=value)
        return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    if isinstance(dtype, BooleanType):
        return bool(value)
    raise TypeError(f"unsupported declared type {dtype.simpleString()}")


# Python types that go into a column of a declared type as they are.
_READY = {StringType: str, LongType: int, IntegerType: int, DoubleType: float}


def _arrow_batch(rows: list[list], fields: list[StructField], schema: pa.Schema, zone: str) -> pa.RecordBatch:
    """Rows of sheet values as typed columns; times without a zone are in ``zone``."""
    columns = []
    for values, field, target in zip(zip(*rows), fields, schema):
        ready = _READY.get(type(field.dataType))
        cells = [v if v is None or type(v) is ready else _convert(v, field.dataType) for v in values]
        if isinstance(field.dataType, TimestampType):
            columns.append(pc.assume_timezone(pa.array(cells, pa.timestamp("us")), zone, ambiguous="latest").cast(target.type))
        else:
            columns.append(pa.array(cells, target.type, from_pandas=True))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _decoder(schema: StructType, out_schema: StructType, sheet: str | None, batch_rows: int, zone: str):
    names = [f.name for f in schema.fields]
    width, origin, arrow_schema = len(names), len(out_schema.fields) > len(names), to_arrow_schema(out_schema)

    def sheet_batches(path: str, z: zipfile.ZipFile, fh: BinaryIO) -> Iterator[pa.RecordBatch]:
        texts, dates = _shared_texts(z), _date_styles(z)
        shared, sheet_row, out = pa.array(texts, pa.string()), 0, []
        for before, block, after in _row_blocks(fh):
            if sheet_row and after and not origin:
                batch = _plain_columns(block.decode(), schema.fields, arrow_schema, shared, dates)
                if batch is not None:
                    if out:
                        yield _arrow_batch(out, out_schema.fields, arrow_schema, zone)
                        out = []
                    sheet_row += batch.num_rows
                    yield batch
                    continue
            for row in _parsed_rows(io.BytesIO(before + block + after), texts, dates):
                sheet_row += 1
                if sheet_row == 1:
                    check_header(path, row)
                    continue
                if not row:
                    continue
                if len(row) > width:
                    if any(cell is not None for cell in row[width:]):
                        raise SheetHeaderMismatch(f"{path}: row {sheet_row} has cells beyond column {names[-1]}")
                    del row[width:]
                elif len(row) < width:
                    row += [None] * (width - len(row))
                if origin:
                    row += [path, sheet_row]
                out.append(row)
                if len(out) >= batch_rows:
                    yield _arrow_batch(out, out_schema.fields, arrow_schema, zone)
                    out = []
        if not sheet_row:
            check_header(path, [])
        if out:
            yield _arrow_batch(out, out_schema.fields, arrow_schema, zone)

    def check_header(path: str, row: list) -> None:
        header = [h if h is None else str(h) for h in row]
        while header and header[-1] is None:
            header.pop()
        if header != names:
            raise SheetHeaderMismatch(f"{path}: header {header} differs from {names}")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in ((p.as_py(), c.as_py()) for batch in batches for p, c in zip(batch["path"], batch["content"])):
            with zipfile.ZipFile(io.BytesIO(content)) as z, z.open(_sheet_path(z, sheet)) as fh:
                yield from sheet_batches(path, z, fh)
    return decode


def read_workbooks(spark: SparkSession, folder: str, schema: StructType | str,
                   sheet: str | None = None, with_origin: bool = False,
                   glob: str = "*.xlsx", batch_rows: int = 10000) -> DataFrame:
    """Read one sheet (the first, or ``sheet`` by name) of every workbook in a folder.

    ``with_origin`` adds ``source_file`` and the 1-based ``sheet_row``, so
    callers can restore the sheet order of rows.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    out_schema = schema
    if with_origin:
        out_schema = StructType(schema.fields + [StructField("source_file", StringType()),
                                                 StructField("sheet_row", LongType())])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                  .option("recursiveFileLookup", "true").load(folder)
                  .select("path", "content"))
    # Spark packs whole files into read tasks (up to spark.sql.files.maxPartitionBytes);
    # file bytes are decoded where they were read, never shuffled.
    zone = spark.conf.get("spark.sql.session.timeZone")
    return files.mapInArrow(_decoder(schema, out_schema, sheet, batch_rows, zone), out_schema)
