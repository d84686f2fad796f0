"""CSV files whose whole text lies in a table column, one row per landed file.

Files differ in their columns and the order of them, so a record comes back as
a map from column name to cell.  Jobs pick the cells they know by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsmarket.session import ship_package

_BATCH_CHARS = 16_000_000  # of cells that one output batch holds
# A quoted cell (quotes inside are doubled) or a plain one, then what ends it.
_CELL = re.compile(r'(?:"((?:[^"]|"")*+)"|([^,\n]*?))(,|\r?\n|\r?\Z)')


def landed_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and ``body`` of every ``.csv`` file (any case) directly in a folder."""
    files = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))


def split_records(body: str) -> Iterator[list[str]]:
    """The cells of each line of a CSV text; quoted cells may hold commas, quotes and line breaks.

    Lines end in LF or CRLF, the last one with or without.  A byte-order mark
    is left out.  An empty line is one empty cell.
    """
    at, end, cells = int(body.startswith("\ufeff")), len(body), []
    while at < end or cells:
        cell = _CELL.match(body, at)
        quoted, plain, stop = cell.groups()
        cells.append(plain if quoted is None else quoted.replace('""', '"'))
        at = cell.end()
        if stop != ",":
            yield cells
            cells = []


def csv_records(files: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every file: the ``keep`` columns, ``record`` and ``cells``.

    ``body`` holds the text: a header line, then records.  ``record`` is the
    zero-based place in the file; ``cells`` maps the header's names, trimmed and
    in lower case, to the cells as they stand, null where empty.  Missing cells
    at the end of a record are null, surplus ones are left out, and empty lines
    are no records unless the header has a single column.  A null or empty body
    gives no rows.
    """
    ship_package(files.sparkSession)
    names = list(keep)
    schema = files.select(*names).schema.add("record", T.IntegerType()).add("cells", T.MapType(T.StringType(), T.StringType()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, body in enumerate(batch["body"]):
                source = batch.select(names).slice(i, 1)
                for first, rows in _chunks(body.as_py() or ""):
                    same = source.take(pa.array([0] * len(rows), pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.array(range(first, first + len(rows)), pa.int32()),
                         pa.array(rows, pa.map_(pa.string(), pa.string()))], names=[*names, "record", "cells"])

    return files.select(*names, *([] if "body" in names else ["body"])).mapInArrow(parse, schema)


def _chunks(body: str) -> Iterator[tuple[int, list[dict[str, str | None]]]]:
    """Records of one file in lists of bounded size, each with the place of its first record."""
    lines = split_records(body)
    header = [name.strip().lower() for name in next(lines, [])]
    first, rows, size = 0, [], 0
    for cells in lines:
        if cells == [""] and len(header) > 1:
            continue
        cells += [""] * (len(header) - len(cells))
        rows.append({name: cell or None for name, cell in zip(header, cells)})
        size += sum(map(len, cells))
        if size > _BATCH_CHARS or len(rows) == 10_000:
            yield first, rows
            first, rows, size = first + len(rows), [], 0
    if rows:
        yield first, rows
