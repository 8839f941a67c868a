"""Readers for exported files: headed CSV, headerless CSV with a missing token,
whitespace-separated point files and spreadsheet workbooks."""

from __future__ import annotations

import io
import itertools
import os
import re
import uuid
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_headed_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV files with a header line; empty fields are null.

    With a schema the columns are typed directly (no inference pass). Without one,
    types are inferred from the data.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def widen_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast inferred columns to the types of ``schema``, by name and in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_named_csv(spark: SparkSession, path: str, schema: StructType, missing: str = "?") -> DataFrame:
    """Headerless comma-separated lines with named, typed columns; leading blanks skipped, ``missing`` is null."""
    return (spark.read.schema(schema).option("header", False).option("ignoreLeadingWhiteSpace", True)
            .option("nullValue", missing).option("mode", "FAILFAST").csv(path))


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """Whitespace-separated numbers per line, last column the target.

    Files named ``{dataset}_{sheet}.txt``, or in folders ``dataset=.../sheet=...``, give those two columns; two numbers
    on a line are (x0, y), three are (x0, x1, y).
    """
    lines = spark.read.text(path)
    if not {"dataset", "sheet"} <= set(lines.columns):
        dataset, sheet = (F.regexp_extract(F.input_file_name(), r"([^/]+)_([^/_]+)\.txt$", i) for i in (1, 2))
        lines = lines.select("value", dataset.alias("dataset"), sheet.alias("sheet")).where("dataset != ''")
    lines = lines.where(F.trim("value") != "")
    parts = F.split(F.trim("value"), r"\s+")
    three = F.size(parts) == 3
    return lines.select(
        F.col("dataset").cast("string"), F.col("sheet").cast("string"), parts[0].cast("double").alias("x0"),
        F.when(three, parts[1].cast("double")).alias("x1"),
        F.when(three, parts[2]).otherwise(parts[1]).cast("double").alias("y"))


# Workbooks -------------------------------------------------------------------------

SHEET_ROWS = 1_048_576
ROWS_AT_ONCE = 10_000  # of a sheet, held as Python values
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first sheet of an .xlsx file, row by row (empty cells None), without holding the whole sheet.

    A sheet with all the rows that one can hold goes on in the next, below a header of its own.
    """
    main = f"{{{_NS['m']}}}"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{main}t")))
        sheets = sorted((n for n in z.namelist() if re.match(r"xl/worksheets/sheet\d+\.xml$", n)), key=lambda n: (len(n), n))
        for name in sheets:
            data, held = None, 0
            for event, row in ET.iterparse(z.open(name), ("start", "end")):
                if event == "start":
                    data = row if row.tag == f"{main}sheetData" else data
                    continue
                if row.tag != f"{main}row":
                    continue
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{main}t"))
                    else:
                        v = c.find("m:v", _NS)
                        text = None if v is None else v.text
                        if kind == "s" and text is not None:
                            text = shared[int(text)]
                    cells[_col_index(c.get("r"))] = text
                width = max(cells) + 1 if cells else 0
                held += 1
                if held > 1 or name == sheets[0]:
                    yield [cells.get(i) for i in range(width)]
                data.clear()
            if held < SHEET_ROWS:
                break


def read_workbooks(spark: SparkSession, path: str, schema: StructType, sheet_col: str = "sheet") -> DataFrame:
    """Union the first sheet of every workbook under ``path``; the header row names the columns.

    Files are read whole (one task per file) and parsed on executors with the
    standard library; ``sheet_col`` comes from the file name (``name.xlsx``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    data_fields = [f for f in schema.fields if f.name != sheet_col]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, content in zip(batch["path"], batch["content"]):
                rows = workbook_rows(content.as_py())
                header = [h.strip() if h else h for h in next(rows, [])]
                sheet = re.sub(r"\.xlsx$", "", p.as_py().rsplit("/", 1)[-1])
                places = [header.index(f.name) if f.name in header else len(header) for f in data_fields]
                while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    cells = {f.name: pa.array([r[i] or None if i < len(r) else None for r in some], pa.string())
                             for f, i in zip(data_fields, places)}
                    cells[sheet_col] = pa.array([sheet] * len(some), pa.string())
                    yield pa.record_batch([cells[f.name] for f in schema.fields], [f.name for f in schema.fields])

    as_text = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = files.mapInArrow(parse, as_text)
    return parsed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _cell_ref(row: int, col: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def _write_workbook(path: str, header: list[str], rows: Iterable[Sequence]) -> None:
    """A minimal .xlsx: inline strings for text, numbers as values, empty cells omitted.

    Rows go to the file as they come, to a further sheet with the same header when one is full. The file appears under its name only
    when it is whole, so a task that runs again replaces it.
    """
    def cell(r, c, v):
        ref = _cell_ref(r, c)
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
        return f'<c r="{ref}"><v>{repr(float(v)) if isinstance(v, float) else v}</v></c>'

    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006"
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    xml = '<?xml version="1.0" encoding="UTF-8"?>'
    rows, sheets, more = iter(rows), 0, True
    part = f"{path}.{uuid.uuid4().hex}.part"
    with zipfile.ZipFile(part, "w", zipfile.ZIP_DEFLATED) as z:
        while more:
            sheets += 1
            with z.open(f"xl/worksheets/sheet{sheets}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'{xml}<worksheet xmlns="{ns}"><sheetData>'.encode())
                for i, values in enumerate(itertools.chain([header], itertools.islice(rows, SHEET_ROWS - 1)), start=1):
                    sheet.write((f'<row r="{i}">' + "".join(cell(i, j, v) for j, v in enumerate(values)) + "</row>").encode())
                sheet.write(b"</sheetData></worksheet>")
            more = (following := next(rows, None)) is not None
            rows = itertools.chain([following], rows) if more else rows
        each = range(1, sheets + 1)
        z.writestr("[Content_Types].xml", f'{xml}<Types xmlns="{package}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>'
                   + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i in each) + "</Types>")
        z.writestr("_rels/.rels", f'{xml}<Relationships xmlns="{package}/relationships"><Relationship Id="rId1" Type="{rel}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'{xml}<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   + "".join(f'<sheet name="Sheet{i}" sheetId="{i}" r:id="rId{i}"/>' for i in each) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'{xml}<Relationships xmlns="{package}/relationships">'
                   + "".join(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in each) + "</Relationships>")
    os.replace(part, path)


def write_workbooks(df: DataFrame, path: str, sheet_col: str, order_col: str) -> None:
    """Write one workbook ``{sheet}.xlsx`` for each value of ``sheet_col``, its rows in ``order_col`` order.

    Executors write the files, each value's rows in one task. ``path`` is a folder that all of them see as a local one.
    """
    columns = [c for c in df.columns if c != sheet_col]
    os.makedirs(path, exist_ok=True)

    def write(key, rows):
        some = rows.sort_by(order_col).select(columns).to_batches(max_chunksize=ROWS_AT_ONCE)
        name = str(key[0].as_py())
        _write_workbook(os.path.join(path, f"{name}.xlsx"), columns, (r for b in some for r in zip(*b.to_pydict().values())))
        return pa.table({"file": [name]})

    df.groupBy(sheet_col).applyInArrow(write, "file string").collect()
