"""Readers and writers on files built here, with odd cells and broken files."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pytest
from pyspark.sql import types as T

from geotables.sinks import products
from geotables.sources.workbooks import read_workbooks

# Rows below are made up for the tests.


def _workbook(rows) -> bytes:
    """A small .xlsx: sheet "other" first, sheet "sample" with shared, inline and phonetic strings."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    shared = ['<si><t>ID</t></si>', '<si><t>髙橋</t><rPh sb="0" eb="1"><t>タカ</t></rPh></si>',
              '<si><r><t>Rich</t></r><r><t xml:space="preserve"> text </t></r></si>']
    sheet = [f'<worksheet {ns}><sheetData>']
    sheet.append('<row r="2"><c r="A2" t="inlineStr"><is><t>filler</t></is></c></row>')
    sheet.append('<row r="6"><c r="A6" t="s"><v>0</v></c><c r="C6" t="inlineStr"><is><t>NAME</t></is></c></row>')
    sheet.extend(rows)
    sheet.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="other" sheetId="1" r:id="rId1"/>'
                                       f'<sheet name="sample" sheetId="2" r:id="rId2"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/sheet2.xml"/>'
                    '<Relationship Id="rId2" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", "".join(sheet))
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {ns}><sheetData><row r="6"><c r="A6" t="inlineStr">'
                                                 f'<is><t>wrong</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbooks_follow_sheet_names_and_sparse_cells(spark, workdir):
    folder = os.path.join(workdir, "books")
    os.makedirs(folder)
    rows = [
        '<row r="7"><c r="A7" t="inlineStr"><is><t xml:space="preserve"> 7 </t></is></c><c r="C7" t="s"><v>1</v></c></row>',
        '<row r="9"><c r="C9" t="s"><v>2</v></c></row>',
        '<row r="10"><c r="A10"/><c r="C10"/></row>',
        '<row r="12"><c r="A12"><v>12</v></c></row>',
    ]
    with open(os.path.join(folder, "b one.xlsx"), "wb") as fh:
        fh.write(_workbook(rows))
    got = sorted(tuple(r) for r in read_workbooks(spark, folder, header=["ID", "NAME"], columns=["id", "name"]).collect())
    assert got == [
        ("b one.xlsx", 7, " 7 ", "髙橋"),
        ("b one.xlsx", 9, None, "Rich text "),
        ("b one.xlsx", 10, None, None),
        ("b one.xlsx", 12, "12", None),
    ]


def test_products_resolve_to_the_latest_commit_only(spark, workdir):
    out = os.path.join(workdir, "products")
    df = spark.createDataFrame([(1,)], "x long")
    products.write_product(spark, out, "p", "r1", lambda p: df.write.parquet(p), "parquet")
    # A version written but never committed stays invisible.
    df.selectExpr("x + 100 AS x").write.parquet(products.version_path(out, "p", "r2"))
    assert spark.read.parquet(products.require_version(spark, out, "p")).collect()[0]["x"] == 1
    products.write_product(spark, out, "p", "r3", lambda p: df.selectExpr("x + 1 AS x").write.parquet(p), "parquet")
    assert spark.read.parquet(products.require_version(spark, out, "p")).collect()[0]["x"] == 2


def test_input_fingerprint_follows_file_changes(spark, workdir):
    import time

    folder = os.path.join(workdir, "inputs")
    os.makedirs(os.path.join(folder, "t.parquet"))
    part = os.path.join(folder, "t.parquet", "part-0.parquet")
    with open(part, "wb") as fh:
        fh.write(b"one")
    missing = os.path.join(folder, "absent.parquet")
    first = products.input_fingerprint(spark, [os.path.join(folder, "t.parquet"), missing])
    assert first == products.input_fingerprint(spark, [os.path.join(folder, "t.parquet"), missing])
    time.sleep(0.01)
    with open(part, "wb") as fh:
        fh.write(b"two!")
    assert first != products.input_fingerprint(spark, [os.path.join(folder, "t.parquet"), missing])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path
