"""WARC archives as a Spark data source, for reading and writing.

``register(spark)`` makes the format ``warc`` available:

    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder)

Reading plans one partition for each part of up to ``split_bytes`` of a file. A
record's header is parsed first. Equality filters on ``record_type``, ``uri``
and ``record_id`` are applied to the header alone, and a payload that is not
wanted (option ``payload`` = false, or a record filtered out) is skipped by its
length without being read. Files are uncompressed, so that skipping is a seek.

Writing makes one file for each task under a name of its own attempt; a list of
the files of successful tasks is stored when the job commits, and only listed
files are read. Lost or repeated tasks therefore leave no records behind.

Paths may be URIs of any file system that pyarrow opens.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, uri string, payload_digest string, "
    "payload_length long, refers_to string, payload binary"
)
#: WARC header fields by column. The payload's full length is kept for revisits, which store none of it.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "WARC-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
LISTING = "_files-"
DATE = "2000-01-01T00:00:00Z"
#: Bytes of payload in one Arrow batch, unless a single record has more.
BATCH_BYTES = 16 << 20


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a local path or URI."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri):
        return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return pafs.LocalFileSystem(), uri


@dataclass
class FileSplit(InputPartition):
    """The records of a file that begin in [start, end)."""

    path: str
    start: int
    end: int


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


def header(values: dict[str, object], content_length: int) -> bytes:
    """The header of one record; line ends in values would end it early and become spaces."""
    lines = ["WARC/1.1", f"WARC-Date: {values.get('date') or DATE}"]
    lines += [f"{name}: {re.sub(r'[\r\n]+', ' ', str(values[c]))}" for c, name in FIELDS.items() if values.get(c) is not None]
    return "\r\n".join([*lines, f"Content-Length: {content_length}", "", ""]).encode()


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, base = open_folder(self.folder)
        files.create_dir(base)
        name = f"part-{uuid.uuid4().hex}.warc"
        with files.open_output_stream(f"{base}/{name}") as out:
            for batch in iterator:
                columns = {c: batch.column(c) for c in batch.schema.names}
                for i in range(batch.num_rows):
                    values = {c: v[i].as_py() for c, v in columns.items()}
                    payload = values.pop("payload", None) or b""
                    out.write(header(values, len(payload)))
                    out.write(payload)
                    out.write(b"\r\n\r\n")
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, base = open_folder(self.folder)
        files.create_dir(base)
        with files.open_output_stream(f"{base}/{LISTING}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        files, base = open_folder(self.folder)
        for m in messages:
            if m:
                files.delete_file(f"{base}/{m.name}")


class WarcReader(DataSourceReader):
    """Reads records header first; ``wanted`` holds the values that filters ask for."""

    def __init__(self, folder: str, schema: StructType, split_bytes: int, with_payload: bool):
        self.folder, self.names, self.split_bytes = folder, schema.names, split_bytes
        self.with_payload = with_payload and "payload" in self.names
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute[0] in ("record_type", "uri", "record_id") and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[FileSplit]:
        files, base = open_folder(self.folder)
        listed = [x for x in files.get_file_info(pafs.FileSelector(base)) if x.base_name.startswith(LISTING)]
        names = [n for x in listed for n in json.loads(files.open_input_stream(x.path).read())]
        sizes = files.get_file_info([f"{base}/{n}" for n in names])
        return [FileSplit(x.path, a, min(a + self.split_bytes, x.size)) for x in sizes for a in range(0, x.size, self.split_bytes)]

    def read(self, partition: FileSplit | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without records
            return
        files, _ = open_folder(self.folder)
        rows, size = [], 0
        with files.open_input_file(partition.path) as source:
            for row in self._records(source, partition):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if size > BATCH_BYTES or len(rows) >= 10_000:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        return pa.record_batch([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.names], self.names)

    def _records(self, source: pa.NativeFile, part: FileSplit) -> Iterator[dict]:
        at = 0 if part.start == 0 else self._next_record(source, part.start)
        while at is not None and at < part.end:
            source.seek(at)
            head = source.read(2048)
            while b"\r\n\r\n" not in head:
                more = source.read(1 << 16)
                if not more:
                    return
                head += more
            end = head.index(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head[:end].decode().split("\r\n")[1:])
            length, body = int(fields["Content-Length"]), at + end + 4
            row = {c: fields.get(name) for c, name in FIELDS.items()}
            if all(row[c] == v for c, v in self.wanted.items()):
                row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else length
                if self.with_payload:
                    own = head[end + 4 : end + 4 + length]
                    source.seek(body + len(own))
                    row["payload"] = own + source.read(length - len(own))
                yield row
            at = body + length + 4

    def _next_record(self, source: pa.NativeFile, start: int) -> int | None:
        """The offset of the first record that begins at or after ``start``, found from the file's beginning by headers."""
        at, size = 0, source.size()
        while at < start:
            source.seek(at)
            head = source.read(2048)
            while b"\r\n\r\n" not in head:
                head += source.read(1 << 16)
            end = head.index(b"\r\n\r\n")
            at += end + 8 + int(re.search(rb"\r\nContent-Length: (\d+)", head[:end])[1])
        return at if at < size else None


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"], schema, int(self.options.get("split_bytes", 128 << 20)), self.options.get("payload", "true") == "true"
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("a WARC folder is only ever added to; write to a new one")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format available in a session, with filters handed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
