"""Token counts of documents in flat token files.

Such a file is nothing but token ids, one document after the other, each ended
by a separator id; there is no index. Files are scanned in blocks, in parallel:
numpy finds the separators of a block, and a running sum over the blocks tells
where the document began that a block's first separator ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import written

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 8


def _open(path: str) -> pa.NativeFile:
    """Open a file by the URI that Spark lists it under, in any store that Arrow can read."""
    if path.startswith("file:/"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files ``part-*`` in ``folder``: ``file``,
    ``document`` (its number there, from 0), ``start`` and ``n_tokens``, the
    separator left out.

    Two separators in a row enclose an empty document. Tokens after the last
    separator are a document as well. Empty files have none."""
    width = np.dtype(dtype).itemsize
    block_bytes = block_tokens * width
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select(
        "path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("at"))
    tasks = -(-blocks.count() // BLOCKS_PER_TASK) or 1

    def separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as file:
                    file.seek(row["at"])
                    tokens = np.frombuffer(file.read(min(block_bytes, row["length"] - row["at"])), dtype)
                first = row["at"] // width
                ends = np.flatnonzero(tokens == separator) + first
                if row["at"] + block_bytes >= row["length"] and (not len(tokens) or tokens[-1] != separator):
                    ends = np.append(ends, first + len(tokens))  # the file's end closes its last document
                yield pa.RecordBatch.from_pydict({"path": [row["path"]], "at": [row["at"]], "ends": [ends]})

    found = written(blocks.repartition(tasks, "path", "at").mapInArrow(
        separators, T.StructType().add("path", T.StringType()).add("at", T.LongType())
        .add("ends", T.ArrayType(T.LongType()))), "separators")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"))
    documents = found.join(carried, ["path", "at"]).select(
        "path", "documents", "open", "ends", F.posexplode("ends").alias("nth", "end"))
    start = F.when(F.col("nth") > 0, F.get("ends", F.col("nth") - 1) + 1).otherwise(F.col("open"))
    return documents.select(F.element_at(F.split("path", "/"), -1).alias("file"),
                            (F.col("documents") + F.col("nth")).alias("document"), start.alias("start"),
                            (F.col("end") - start).alias("n_tokens"))
