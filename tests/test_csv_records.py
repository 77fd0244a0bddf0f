"""One CSV file read by many tasks gives what one task reads.  All cells are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from geotables.plans.conversion import CONVERTED, convert_files, read_converted
from geotables.sinks import products
from geotables.sinks.text_files import write_text_files


@pytest.fixture()
def split_every(spark):
    """Sets the size of the pieces that files are read in."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}

    def set_size(size: int) -> None:
        spark.conf.set(names[0], size)
        spark.conf.set(names[1], 1)

    yield set_size
    for name, value in before.items():
        spark.conf.set(name, value)


def field(cell: str | None) -> str:
    if cell is None:
        return ""
    return '"' + cell.replace('"', '""') + '"' if cell == "" or set(cell) & set(',"\r\n') else cell


def test_text_files_are_written_whole_under_their_own_paths(spark, workdir):
    rows = [("a/x", n, f"髙{n}") for n in range(2500)] + [("a/empty", 0, None), ("b", 1, "2"), ("b", 0, "1")]
    for _ in range(2):  # as when tasks are repeated
        written = write_text_files(spark.createDataFrame(rows, "path string, n int, value string"), workdir, "n", "cp932")
        assert sorted(r["path"] for r in written.collect()) == ["a/empty", "a/x", "b"]
    found = {os.path.relpath(os.path.join(d, f), workdir) for d, _, files in os.walk(workdir) for f in files}
    assert found == {"a/empty", "a/x", "b"}
    texts = [open(os.path.join(workdir, name), encoding="cp932").read() for name in ("a/empty", "a/x", "b")]
    assert texts == ["", "".join(f"髙{n}\n" for n in range(2500)), "1\n2\n"]


def test_conversion_keeps_one_file_for_each_delivered_file(spark, workdir):
    delivered, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    files = {
        "s 1/2024-01-01_x.csv": 'ID,名\r\n1,"髙\r\n①"\r\n2,\r\n',
        "s+2/2024-01-01_x.csv": 'B,A\n"","1,2"\n',
        "only_header_x.csv": "ID,名\n",
        "zero_x.csv": "",
        "other.txt": "not asked for",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(delivered, name)), exist_ok=True)
        with open(os.path.join(delivered, name), "w", encoding="cp932", newline="") as f:
            f.write(text)
    status = convert_files(spark, delivered, "*_x.csv", out, "run")
    names = sorted(name for name in files if name.endswith("_x.csv"))
    assert sorted(map(tuple, status.collect())) == [(n, "empty" if n == "zero_x.csv" else "converted") for n in names]
    assert sorted(map(tuple, read_converted(spark, out, 2).collect())) == [
        ("s 1/2024-01-01_x.csv", 1, "ID,名", "1", "髙\r\n①"), ("s 1/2024-01-01_x.csv", 2, "ID,名", "2", None),
        ("s+2/2024-01-01_x.csv", 1, "B,A", "", "1,2"),
    ]
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(products.require_version(spark, out, CONVERTED))
    contents = [bytes(r["content"]) for r in written.where("length > 0").collect()]
    assert len(contents) == 3 and all(c.startswith(b"\xef\xbb\xbf") and c.count(b"\xef\xbb\xbf") == 1 for c in contents)

    with open(os.path.join(delivered, "broken_x.csv"), "wb") as f:  # bytes that no CP932 text has
        f.write(b"ID\n\x81\x00\xff\n")
    with pytest.raises(Exception, match="not valid in the file encoding"):
        convert_files(spark, delivered, "*_x.csv", out, "second")
    assert products.require_version(spark, out, CONVERTED).endswith("run")
