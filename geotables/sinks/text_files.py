"""Write many text files at once, each under a path of its own."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from geotables.session import ship_package
from geotables.sources.workbooks import file_system

Batches = Iterable[pa.RecordBatch]
LINES_AT_ONCE = 1000


def _writer(folder: str, encoding: str, errors: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def write(batches: Batches) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        lines = (line for batch in batches for line in zip(batch["path"].to_pylist(), batch["value"].to_pylist()))
        made: set[str] = set()
        paths = []
        for path, own in itertools.groupby(lines, key=lambda line: line[0]):
            target, unfinished = posixpath.join(root, path), posixpath.join(root, f"_{uuid.uuid4().hex}")
            parent = posixpath.dirname(target)
            if parent not in made:
                system.create_dir(parent, recursive=True)
                made.add(parent)
            with system.open_output_stream(unfinished) as out:
                while some := list(itertools.islice(own, LINES_AT_ONCE)):
                    out.write("".join(f"{value}\n" for _, value in some if value is not None).encode(encoding, errors))
            system.move(unfinished, target)
            paths.append(path)
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return write


def write_text_files(lines: DataFrame, folder: str, order_by: str, encoding: str = "utf-8", errors: str = "strict") -> DataFrame:
    """Write the column ``value`` of ``lines`` to one file under ``folder`` for each ``path``, in the order of ``order_by``.

    The files are written when the returned list of their paths is.  A null value writes no
    line, so a path with nothing else gets an empty file.  One task writes a file, under a
    hidden name until it is whole; a repeated task replaces what it wrote before.
    """
    ship_package(lines.sparkSession)
    dealt = lines.repartition("path").sortWithinPartitions("path", order_by)
    return dealt.select("path", "value").mapInArrow(_writer(folder, encoding, errors), "path string")
