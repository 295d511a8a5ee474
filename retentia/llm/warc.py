"""Web archives (WARC) as a Spark data source, and archives without repeated payloads.

``register_warc(spark)`` makes the format ``warc`` known. Reading plans one
task per file, small files together. Each record's headers are parsed first;
filters on the record type or any other header column decide then whether the
rest is read at all, and payloads are skipped unless the schema asks for them:

    spark.read.format("warc").schema("record_id string, target_uri string").load(folder)

Writing takes the same columns. Archives ending in ``.gz`` are compressed
record by record, as crawlers do it."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .tables import fresh_folder, read_corpus, written

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": b"WARC-Record-ID", "record_type": b"WARC-Type", "target_uri": b"WARC-Target-URI",
           "refers_to": b"WARC-Refers-To", "payload_digest": b"WARC-Payload-Digest"}
SAME_PAYLOAD = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Small files are read together up to this size; a writer begins a new file beyond it.
FILE_BYTES = 128 << 20
#: Records are handed to Spark in batches of about this size.
BATCH_BYTES = 8 << 20
#: Shorter payloads are stored again rather than referred to.
SHORTEST_SHARED = 100

_BETWEEN_BRACKETS = re.compile(rb"<(.*)>", re.DOTALL)
_UNSAFE = re.compile(r"[\x00-\x20\x7F]")

_TESTS: dict[type[ds.Filter], Callable[[Any, Any], bool]] = {
    ds.EqualTo: lambda value, other: value == other,
    ds.In: lambda value, others: value in others,
    ds.GreaterThan: lambda value, other: value > other,
    ds.GreaterThanOrEqual: lambda value, other: value >= other,
    ds.LessThan: lambda value, other: value < other,
    ds.LessThanOrEqual: lambda value, other: value <= other,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: str.__contains__,
    ds.IsNotNull: lambda value, _: True,
}


def _header_lines(file: BinaryIO) -> dict[bytes, bytes]:
    """Header fields up to the blank line, by lower-case name."""
    fields: dict[bytes, bytes] = {}
    while (line := file.readline()).strip():
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _text(name: str, value: bytes | None) -> str | None:
    if value is None:
        return None
    if name in ("record_id", "refers_to") and (inner := _BETWEEN_BRACKETS.fullmatch(value)):
        value = inner[1]
    return value.decode("utf-8", "replace").removeprefix("sha256:" if name == "payload_digest" else "")


def read_records(file: BinaryIO, wanted: set[str], accept: Callable[[dict[str, Any]], bool]) -> Iterator[dict[str, Any]]:
    """The records of an archive whose headers ``accept`` takes, with the ``wanted`` columns.

    ``file`` must be able to seek forward. Whatever isn't needed is passed over unread."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        fields = _header_lines(file)
        left = int(fields[b"content-length"])
        record: dict[str, Any] = {name: _text(name, fields.get(field.lower())) for name, field in HEADERS.items()}
        record["payload_bytes"], record["payload"] = ..., None  # the size isn't known yet
        if wanted & {"payload", "payload_bytes"} and accept(record):
            is_http = fields.get(b"content-type", b"").replace(b" ", b"").startswith(b"application/http")
            if is_http and left:
                start = file.tell()
                file.readline()
                http = _header_lines(file)
                left -= file.tell() - start
                record["payload_bytes"] = left
                if record["record_type"] == "revisit":
                    size = http.get(b"content-length", b"")
                    record["payload_bytes"] = int(size) if size.isdigit() else None
            else:
                record["payload_bytes"] = left
            if "payload" in wanted and record["record_type"] != "revisit" and accept(record):
                record["payload"] = file.read(left)
                left = 0
        file.seek(left, io.SEEK_CUR)
        if accept(record):
            yield record


def record_bytes(record: dict[str, Any], date: str) -> bytes:
    """One archive record of a web page; a revisit keeps the payload's size and digest, not the payload."""
    revisit = record["record_type"] == "revisit"
    payload = b"" if revisit else record["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (
        record["payload_bytes"] if revisit else len(payload))
    lines = [b"WARC/1.1", b"WARC-Date: " + date.encode()]
    for name, field in HEADERS.items():
        if (value := record[name]) is not None:
            value = _UNSAFE.sub(lambda sign: f"%{ord(sign[0]):02X}", value)
            form = {"record_id": "<{}>", "refers_to": "<{}>", "payload_digest": "sha256:{}"}.get(name, "{}")
            lines.append(field + b": " + form.format(value).encode())
    if revisit:
        lines.append(b"WARC-Profile: " + SAME_PAYLOAD)
    lines += [b"Content-Type: application/http;msgtype=response", b"Content-Length: %d" % (len(http) + len(payload))]
    return b"\r\n".join(lines) + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class Files(ds.InputPartition):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads whole archive files; header filters are applied while reading."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute[0] in {*HEADERS, "payload_bytes"}:
                self.filters.append((f.attribute[0], type(f), getattr(f, "value", None)))
            else:
                yield f

    def _accept(self, record: dict[str, Any]) -> bool:
        """Whether a record passes all filters; a value still unread (...) passes."""
        return all(record[name] is ... or record[name] is not None and _TESTS[kind](record[name], value)
                   for name, kind, value in self.filters)

    def partitions(self) -> Sequence[Files]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        parts, size = [Files([])], 0
        for file in sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if parts[-1].paths and size + file.size > FILE_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(file.path)
            size += file.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema, names = to_arrow_schema(self.schema), self.schema.names
        wanted = {*names, *(name for name, _, _ in self.filters)}
        rows: list[dict[str, Any]] = []
        size = 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for record in read_records(file, wanted, self._accept):
                    rows.append({name: record[name] for name in names})
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Every task writes hidden files; they get their names when all tasks are done."""

    def __init__(self, path: str, compressed: bool):
        self.path, self.ending = path, ".warc.gz" if compressed else ".warc"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        files: list[str] = []
        out = None
        for batch in iterator:
            for record in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"pages-{uuid.uuid4().hex}{self.ending}")
                    out = store.open_output_stream(f"{folder}/.{files[-1]}", compression=None)
                data = record_bytes(record, date)
                out.write(gzip.compress(data, 1) if self.ending.endswith(".gz") else data)
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for file in (file for message in messages if message for file in message.files):
            store.move(f"{folder}/.{file}", f"{folder}/{file}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for file in (file for message in messages if message for file in message.files):
            store.delete_file(f"{folder}/.{file}")


class WarcDataSource(ds.DataSource):
    """The format ``warc``; option ``compression`` is ``gzip`` or ``none`` when writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def _path(self) -> str:
        path = self.options["path"]
        return path if "://" in path or path.startswith("file:") else f"file://{path}"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self._path(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder or the mode append")
        return WarcWriter(self._path(), self.options.get("compression", "gzip") == "gzip")


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters passed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, shortest: int = SHORTEST_SHARED) -> DataFrame:
    """One archive record per page, as the format ``warc`` takes it.

    Of pages with equal payloads of at least ``shortest`` bytes, the one with
    the smallest page_id is a response and the others revisit it; all other
    pages are responses. A null html is an empty payload. Rows that share that
    smallest page_id are all responses, and so are rows without a page_id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    records = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    # Only digests, ids and sizes are grouped. The few shared ones are stored, so that Spark knows their size.
    shared = written(
        records.where(F.col("payload_bytes") >= shortest).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
        .select("payload_digest", "first"), "shared-payloads")
    revisit = F.col("first").isNotNull() & (F.col("page_id") > F.col("first"))
    urn = F.lit("urn:page:")
    return records.join(shared, "payload_digest", "left").select(
        F.concat(urn, F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.concat(urn, F.col("first").cast("string"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``."""
    register_warc(pages.sparkSession)
    archive_records(pages).write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, payload size and digest, type and ``refers_to`` of every archived page.

    Sizes and digests of responses come from the payload itself, those of
    revisits from their headers."""
    register_warc(spark)
    archives = spark.read.format("warc")
    responses = archives.schema("record_id string, record_type string, refers_to string, payload binary").load(
        folder).where("record_type = 'response'").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
    revisits = archives.schema("record_id string, payload_bytes long, payload_digest string, record_type string, "
                               "refers_to string").load(folder).where("record_type = 'revisit'")

    def page(name: str) -> Column:
        return F.substring_index(name, ":", -1).try_cast("long").alias("page_id" if name == "record_id" else name)

    return responses.unionByName(revisits).select(
        page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives and read them back."""
    folder = fresh_folder(spark, "web-archives")
    write_archives(read_corpus(spark, base_dir, "pages").select("page_id", "url", "html"), folder)
    return read_archives(spark, folder)
