"""Read the first sheet of ``.xlsx`` workbooks into customer rows.

Files are listed with Spark's ``binaryFile`` source and parsed in parallel,
one file per task step (a workbook is a zip archive and cannot be split);
each sheet row becomes a list of cell texts, and the rows then go through the
same header binding and typed parsing as CSV uploads.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parsing runs on executors; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    text = value.text if value is not None and value.text is not None else ""
    if kind == "s" and text:
        return shared[int(text)]
    if kind == "b":
        return "True" if text == "1" else "False"
    return text


def first_sheet_rows(content: bytes) -> list[list[str]]:
    """Cell texts of the first worksheet, row by row (gaps become '')."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ET.fromstring(z.read(path))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str] = {}
        for i, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            values[_column_index(ref) if ref else i] = _cell_text(cell, shared)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i, "") for i in range(width)])
    return rows


def _parse_files(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            for line_no, cells in enumerate(first_sheet_rows(bytes(content))):
                out.append((name, line_no, cells))
        yield pd.DataFrame(out, columns=["upload_id", "line_no", "cells"])


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """(upload_id = file name, line_no, cells) for every row of the first
    sheet of every ``.xlsx`` file under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select("path", "content").mapInPandas(_parse_files, SHEET_ROW_SCHEMA)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Typed customer rows of every workbook with a complete header, bound
    by header name like CSV uploads."""
    from ..schema import REQUIRED_COLUMNS
    from .uploads import bind_columns
    rows = read_sheet_rows(spark, path)
    from ..schema import CUSTOMER_ROW_COLUMNS
    headers = rows.where(F.col("line_no") == 0).select("upload_id", F.col("cells").alias("header"))
    headers = headers.withColumns({f"_pos_{c}": F.array_position(F.col("header"), c).cast("int")
                                   for c in CUSTOMER_ROW_COLUMNS})
    complete = F.size(F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("header"))) == 0
    body = rows.where(F.col("line_no") > 0).withColumnRenamed("cells", "fields")
    data = body.join(headers.where(complete), "upload_id")
    data = data.where(F.size("fields") <= F.size("header"))
    return bind_columns(data).drop("_has_churn")
