"""Workbooks written and read through Spark, and the summary sent back in them."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pytest
from geotables.sources.workbooks import column_index, column_letters, data_rows, read_workbooks, register, write_sheet, write_workbooks
from oracle import compare

# Odd cells, made up for the test.
TEXTS = ["007", " 7 ", "", None, "a\r\nb\tc", "_x0041_", "<&>\"'", "髙🙂", "\x01\x1f", "x" * 40_000, "_", "\ufffe"]


def test_cells_come_back_as_written(spark, workdir):
    rows = [(f"b{i % 3} ü.xlsx", i, t, i / 3 if i % 4 else None) for i, t in enumerate(TEXTS * 2)]
    df = spark.createDataFrame(rows, "book string, at long, text string, value double").repartition(5)
    write_workbooks(df, f"{workdir}/out/books", "book", ["at"], {"TEXT": "text", "VALUE": "value"})
    assert sorted(os.listdir(f"{workdir}/out/books")) == ["b0 ü.xlsx", "b1 ü.xlsx", "b2 ü.xlsx"]
    back = read_workbooks(spark, f"file:{workdir}/out", ["VALUE", "TEXT", "OTHER"]).collect()
    found = sorted((r["workbook"], r["sheet_row"], r["text"], r["value"] and float(r["value"]), r["other"]) for r in back)
    assert found == sorted((b, 7 + i // 3, t, v, None) for b, i, t, v in rows)


def test_format_can_be_used_directly_and_never_replaces_a_workbook(spark, workdir):
    df = spark.createDataFrame([("a.xlsx", 1)], "book string, n int")
    write_workbooks(df, workdir, "book", [], {"N": "n"}, sheet="A & B", skip_rows=0)
    register(spark)
    reader = spark.read.format("workbooks").option("header", json.dumps(["N"])).option("sheet", "A & B").option("skip_rows", 0)
    assert [tuple(r) for r in reader.load(workdir).collect()] == [("a.xlsx", 2, "1")]
    with pytest.raises(Exception, match="a.xlsx"):
        write_workbooks(df, workdir, "book", [], {"N": "n"})
    assert [tuple(r) for r in reader.load(workdir).collect()] == [("a.xlsx", 2, "1")]
    with pytest.raises(Exception, match="no sheet named"):
        read_workbooks(spark, workdir, ["N"]).collect()


def test_small_workbooks_share_a_task_and_an_empty_folder_has_no_rows(spark, workdir):
    df = spark.range(40).selectExpr("concat(id, '.xlsx') as book", "id")
    write_workbooks(df, f"{workdir}/full", "book", [], {"N": "id"})
    books = read_workbooks(spark, f"{workdir}/full", ["N"])
    assert books.rdd.getNumPartitions() == 1 and books.count() == 40
    os.makedirs(f"{workdir}/none")
    assert read_workbooks(spark, f"{workdir}/none", ["N"]).count() == 0


def test_rows_of_a_sheet_are_read_one_by_one():
    file = io.BytesIO()
    write_sheet(file, "s", 5, ["A"], ([i] for i in range(50_000)))
    rows = data_rows(file, "b", "s", 5, ["A"])
    assert next(rows) == ("b", 7, "0")
    assert sum(1 for _ in rows) == 49_999
    assert set(zipfile.ZipFile(file).namelist()) >= {"[Content_Types].xml", "_rels/.rels", "xl/workbook.xml"}


def test_column_letters():
    assert [column_letters(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]
    assert all(column_index(column_letters(i)) == i for i in range(2000))
