"""Excel workbooks (.xlsx) as a Spark data source, to read and to write.

``spark.read.format("workbooks")`` gives one record per data row of one named sheet in every
workbook of a folder; ``read_workbooks`` sets its options.  Workbooks are dealt to tasks by
size.  Each is read through its zip directory and handed on in batches, so that neither a
file nor a sheet is held whole, only the sheet's shared strings.

``write_workbooks`` writes one workbook per name.  A task streams its workbooks into files
that readers do not see; once all tasks are done, the files get their names.

Cells come back as stored text: number and date formats are not applied.  Rows
``1..skip_rows`` are skipped, the next row is the header, and every later row that exists in
the sheet becomes one record, even when all of its cells are blank.
"""

from __future__ import annotations

import fnmatch
import itertools
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from geotables.session import ship_package

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
NS_MAIN, NS_REL, NS_PKG_REL = f"{{{MAIN}}}", f"{{{LINKS}}}", f"{{{PACKAGE}/relationships}}"

FORMAT = "workbooks"
ROWS_PER_BATCH = 10000
TASK_BYTES = 32 << 20  # workbooks read by one task, unless one is larger
LAST_ROW = 1 << 20  # no sheet has more rows

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Characters that XML cannot hold, or changes, are written as _xHHHH_.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


# ---------------------------------------------------------------- reading


def column_index(letters: str) -> int:
    """0-based column index of a column reference such as ``A`` or ``AB``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(item: ET.Element) -> str:
    """Text of a shared or inline string item, without phonetic runs."""
    parts = []
    for child in item:
        if child.tag == NS_MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == NS_MAIN + "r":
            parts += [t.text or "" for t in child.iter(NS_MAIN + "t")]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _elements(stream: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """Elements of one kind that are their parents' only kind; each is dropped after use."""
    above: list[ET.Element] = []
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == NS_MAIN + tag:
            yield element
            above[-1].clear()


def _sheet_target(book: zipfile.ZipFile, sheet: str) -> str:
    """The part that holds the named sheet, found through the workbook's relationships."""
    sheets = ET.fromstring(book.read("xl/workbook.xml")).iter(NS_MAIN + "sheet")
    link = next((s.get(NS_REL + "id") for s in sheets if s.get("name") == sheet), None)
    for relation in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(NS_PKG_REL + "Relationship"):
        if link is not None and relation.get("Id") == link:
            return posixpath.normpath(posixpath.join("/xl", relation.get("Target"))).lstrip("/")
    raise ValueError(f"workbook has no sheet named {sheet!r}")


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        item = cell.find(NS_MAIN + "is")
        return None if item is None else _text_of(item)
    value = cell.find(NS_MAIN + "v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def sheet_rows(file: BinaryIO, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(sheet row number, {column index: text}) for every row of the named sheet."""
    with zipfile.ZipFile(file) as book:
        target, shared = _sheet_target(book, sheet), []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as part:
                shared = [_text_of(item) for item in _elements(part, "si")]
        with book.open(target) as part:
            number = 0
            for row in _elements(part, "row"):
                number = int(row.get("r") or number + 1)
                cells: dict[int, str | None] = {}
                column = -1
                for cell in row.iter(NS_MAIN + "c"):
                    place = _CELL_REF.match(cell.get("r") or "")
                    column = column_index(place[1]) if place else column + 1
                    cells[column] = _cell_text(cell, shared)
                yield number, cells


def data_rows(file: BinaryIO, name: str, sheet: str, skip_rows: int, header: Sequence[str]) -> Iterator[tuple]:
    """Records ``(name, sheet row, *cells)`` of one workbook, cells in ``header`` order."""
    positions: list[int | None] | None = None
    for number, cells in sheet_rows(file, sheet):
        if number == skip_rows + 1:
            found = {(text or "").strip(): column for column, text in cells.items()}
            positions = [found.get(h) for h in header]
        elif number > skip_rows:
            if positions is None:
                raise ValueError(f"{name}: header row {skip_rows + 1} is missing")
            yield (name, number, *[None if p is None else cells.get(p) for p in positions])


@dataclass
class _Workbooks(InputPartition):
    """The workbooks that one task reads."""

    folder: str
    paths: list[str]


class _Reader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.names = schema.names
        self.folders = json.loads(options["folders"]) if "folders" in options else [options["path"]]
        self.glob = options.get("glob", "*.xlsx")
        self.sheet, self.skip_rows = options.get("sheet", "sample"), int(options.get("skip_rows", 5))
        self.header = json.loads(options["header"])

    def partitions(self) -> list[_Workbooks]:
        tasks = []
        for folder in self.folders:
            system, root = file_system(folder)
            files = [system.get_file_info(root)]
            if files[0].type == pafs.FileType.Directory:
                files = system.get_file_info(pafs.FileSelector(root, recursive=True))
            size = TASK_BYTES
            for file in sorted(files, key=lambda f: f.path):
                hidden = any(part[:1] in ("_", ".") for part in file.path[len(root) :].split("/"))
                if file.type == pafs.FileType.NotFound:
                    raise FileNotFoundError(folder)
                if file.type != pafs.FileType.File or hidden or not fnmatch.fnmatchcase(file.base_name, self.glob):
                    continue
                if size + file.size > TASK_BYTES:
                    tasks.append(_Workbooks(folder, []))
                    size = 0
                tasks[-1].paths.append(file.path)
                size += file.size
        return tasks or [_Workbooks("/", [])]

    def read(self, partition: _Workbooks) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(partition.folder)
        types = [pa.string(), pa.int64(), *[pa.string()] * len(self.header)]
        for path in partition.paths:
            with system.open_input_file(path) as file:
                rows = data_rows(file, posixpath.basename(path), self.sheet, self.skip_rows, self.header)
                while batch := list(itertools.islice(rows, ROWS_PER_BATCH)):
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*batch), types)], self.names)


# ---------------------------------------------------------------- writing

_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
    f'<Relationship Id="rId1" Type="{LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
    f'<Relationship Id="rId1" Type="{LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}


def column_letters(index: int) -> str:
    """The reference of a 0-based column, such as ``A`` or ``AB``."""
    letters = ""
    while index >= 0:
        letters, index = chr(65 + index % 26) + letters, index // 26 - 1
    return letters


def _cell(place: str, value: str | float | None) -> str:
    if value is None:
        return f'<c r="{place}"/>'
    if isinstance(value, str):
        text = escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
        return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f'<c r="{place}"><v>{value!r}</v></c>'


def write_sheet(file: BinaryIO, sheet: str, skip_rows: int, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Write a workbook of one sheet: ``skip_rows`` blank rows, the header, then ``rows`` without gaps."""
    columns = [column_letters(i) for i in range(len(header))]
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as book:
        for name, content in _PARTS.items():
            book.writestr(name, _HEAD + content)
        title = escape(sheet, {'"': "&quot;"})
        book.writestr("xl/workbook.xml", f'{_HEAD}<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>'
                                         f'<sheet name="{title}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        with book.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as part:
            part.write(f'{_HEAD}<worksheet xmlns="{MAIN}"><sheetData>'.encode())
            part.write("".join(f'<row r="{i + 1}"/>' for i in range(skip_rows)).encode())
            for number, row in enumerate(itertools.chain([header], rows), skip_rows + 1):
                if number > LAST_ROW:
                    raise ValueError(f"a sheet cannot hold more than {LAST_ROW} rows")
                cells = "".join(_cell(f"{c}{number}", value) for c, value in zip(columns, row))
                part.write(f'<row r="{number}">{cells}</row>'.encode())
            part.write(b"</sheetData></worksheet>")


@dataclass
class _Written(WriterCommitMessage):
    """Names of a task's workbooks, and the files they are in until all tasks are done."""

    files: dict[str, str]


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.sheet, self.skip_rows = options.get("sheet", "sample"), int(options.get("skip_rows", 5))
        self.header = json.loads(options["header"])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, root = file_system(self.folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in iterator for row in zip(*[c.to_pylist() for c in batch.columns]))
        files = {}
        for name, own in itertools.groupby(rows, key=lambda row: row[0]):
            files[name] = posixpath.join(root, f"_{uuid.uuid4().hex}")
            with system.open_output_stream(files[name]) as file:
                write_sheet(file, self.sheet, self.skip_rows, self.header, (row[1:] for row in own))
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        system, root = file_system(self.folder)
        files = {posixpath.join(root, name): path for m in messages if m for name, path in m.files.items()}
        for found in system.get_file_info(list(files)):
            if found.type != pafs.FileType.NotFound:
                raise FileExistsError(found.path)
        for name, path in files.items():
            system.move(path, name)

    def abort(self, messages: list[_Written | None]) -> None:
        system, _ = file_system(self.folder)
        for path in (path for m in messages if m for path in m.files.values()):
            system.delete_file(path)


class WorkbookSource(DataSource):
    """Options: ``header`` (JSON list of names), ``sheet``, ``skip_rows``; for reading also ``glob``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> T.StructType:
        cells = [T.StructField(h.lower(), T.StringType()) for h in json.loads(self.options["header"])]
        return T.StructType([T.StructField("workbook", T.StringType()), T.StructField("sheet_row", T.LongType()), *cells])

    def reader(self, schema: T.StructType) -> _Reader:
        return _Reader(schema, dict(self.options))

    def writer(self, schema: T.StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("workbooks are only added: use mode append")
        return _Writer(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format ``workbooks`` known to the session."""
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)


def read_workbooks(
    spark: SparkSession,
    paths: str | Sequence[str],
    header: Sequence[str],
    columns: Sequence[str] | None = None,
    sheet: str = "sample",
    skip_rows: int = 5,
    path_glob: str = "*.xlsx",
) -> DataFrame:
    """One record per data row of ``sheet`` in every workbook found under ``paths``.

    Columns: ``workbook`` (file name), ``sheet_row`` (1-based) and one text
    column per ``header`` name, named by ``columns`` (default: the header names
    in lower case).  A header name absent from a sheet gives a null column.
    """
    register(spark)
    folders = [paths] if isinstance(paths, str) else list(paths)
    options = {"folders": json.dumps(folders), "header": json.dumps(list(header)), "sheet": sheet, "skip_rows": skip_rows, "glob": path_glob}
    return spark.read.format(FORMAT).options(**options).load().toDF("workbook", "sheet_row", *(columns or [h.lower() for h in header]))


def write_workbooks(
    rows: DataFrame, folder: str, name: str, order_by: Sequence[str], header: dict[str, str], sheet: str = "sample", skip_rows: int = 5
) -> None:
    """Write one workbook per value of the column ``name``, its rows ordered by ``order_by``.

    ``header`` maps each heading to its column.  Text becomes text cells, numbers number
    cells, nulls blank cells.  Each workbook is written by one task, which holds a few rows at
    a time.  A workbook that already exists fails the write.
    """
    register(rows.sparkSession)
    dealt = rows.repartition(name).sortWithinPartitions(name, *order_by).select(name, *header.values())
    options = {"header": json.dumps(list(header)), "sheet": sheet, "skip_rows": skip_rows}
    dealt.write.format(FORMAT).options(**options).mode("append").save(folder)
