"""Web archives: a Spark data source that writes and reads WARC records, and pages as such records.

Each task writes one archive. Every record in it is compressed by itself, and a small file beside
the archive lists where the records start. An archive gets its name once all tasks are done, so
what a lost executor leaves behind is never read.

With that list, several tasks read one archive, each its own range of records. An archive without
it, from elsewhere, is read by one task. The reader gets the wanted record types and headers along
with the plan. It parses a record's headers first and jumps over the block of any record that they
rule out, without decompressing it where the archive has the list; payloads are decoded only if
the query asks for them.

They are options of the reader and not taken from the query's filters: Spark keeps what a Python
source took over from one query for the next query on the same DataFrame, which then lacks rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources import stored_path, table_path

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
ROWS_PER_BATCH = 500
BYTES_PER_BATCH = 8 << 20
SPLIT_BYTES = 64 << 20  # of a compressed archive, for each task
HEAD_BYTES = 1024  # decompressed at a time while reading headers
PACKED_BYTES = 1 << 16
GZIP = 31  # zlib's name for the gzip format

# Column, and the header that it shows.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: each 20 bits are four letters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC records into archives in the folder ``path``.

    Archives that are there already stay, and their pages aren't compared with the new ones.

    Of the pages with equal payloads of at least ``least_bytes``, the one with the largest
    ``page_id`` is written as a response and the others as revisits that refer to it. Rows that
    share that ``page_id`` are all responses. A null payload is empty. ``date`` is the capture
    time, which the pages don't have.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", sha1_base32(F.col("payload")))
    kept = (
        records.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("same"), "response")
    )
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    revisit &= F.octet_length("payload") >= least_bytes
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x1F\x7F]", "")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload"),
        F.lit(CRLF * 2),
    )
    block = F.concat(http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    refers = F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: <{RECORD_ID}"), "response", F.lit(f">{CRLF}"))
    headers = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: <{RECORD_ID}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: "),
        url,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit(CRLF),
        F.when(revisit, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        F.octet_length("block"),
        F.lit(CRLF * 2),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    (
        records.join(kept, F.col("digest") == F.col("same"), "left")
        .withColumn("block", block)
        .select(F.concat(headers.cast("binary"), F.col("block"), F.lit(CRLF * 2).cast("binary")).alias("record"))
        .write.format("warc")
        .mode("append")
        .save(path)
    )


def read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """The headers of the next record, names in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _shown(headers: dict[str, str]) -> dict[str, str | None]:
    """The header columns, without the brackets of ids and the name of the digest."""
    shown = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        shown[column] = shown[column] and shown[column].strip("<>")
    shown["payload_digest"] = shown["payload_digest"] and shown["payload_digest"].removeprefix("sha1:")
    return shown


def read_record(stream: BinaryIO, headers: dict[str, str], wanted: dict[str, set], payloads: bool) -> tuple[dict | None, int]:
    """The record that has these headers, and how many bytes of its block were left unread.

    None unless each header column in ``wanted`` has one of the values given there.
    ``payload_bytes`` is the length of the full payload, which a revisit only declares.
    ``payload`` is None for revisits and unless ``payloads`` is set; a payload that doesn't match
    its digest raises ``ValueError``.
    """
    size = left = int(headers["content-length"])
    row = _shown(headers)
    if any(row[column] not in values for column, values in wanted.items()):
        return None, left
    if headers.get("content-type", "").startswith("application/http"):
        size = None
        while left and (line := stream.readline(left)):
            left -= len(line)
            if line in (b"\r\n", b"\n"):
                break
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length":
                size = int(value)
        size = left if size is None else size
    row["payload_bytes"], row["payload"] = size, None
    if payloads and row["record_type"] != "revisit":
        row["payload"] = stream.read(left)
        if len(row["payload"]) < left:
            raise EOFError(f"the archive ends within {row['record_id']}")
        left = 0
        digest = base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        if row["payload_digest"] not in (None, digest):
            raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
    return row, left


def read_records(stream: BinaryIO, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """The wanted records of a whole archive; see ``read_record``."""
    while (headers := read_headers(stream)) is not None:
        row, left = read_record(stream, headers, wanted, payloads)
        stream.seek(left, 1)
        if row:
            yield row


class PackedRecord(io.RawIOBase):
    """A record of ``length`` compressed bytes, decompressed only as far as it is read."""

    def __init__(self, file: BinaryIO, length: int) -> None:
        self.file, self.length, self.unpack = file, length, zlib.decompressobj(GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.unpack.eof:
            packed = self.unpack.unconsumed_tail
            if not packed:
                packed = self.file.read(min(self.length, PACKED_BYTES))
                self.length -= len(packed)
            data = self.unpack.decompress(packed, len(buffer))
            if not packed and not data:
                raise EOFError("the archive ends within a record")
        buffer[: len(data)] = data
        return len(data)


def read_packed(file: BinaryIO, starts: Iterable[int], wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """The wanted records between the first and the last of ``starts``; see ``read_record``."""
    for start, end in pairwise(starts):
        file.seek(start)
        stream = io.BufferedReader(PackedRecord(file, end - start), HEAD_BYTES)
        row, _ = read_record(stream, read_headers(stream) or {}, wanted, payloads)
        if row:
            yield row


def starts_path(archive: str) -> str:
    """The file that lists where the records of an archive start, and last where it ends."""
    folder, _, name = archive.rpartition("/")
    return f"{folder}/_{name}.starts"


@dataclass
class Written(WriterCommitMessage):
    """The archive that a task wrote, still under its hidden name; empty if it had no records."""

    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes the binary column ``record``, whole WARC records, as an archive per task."""

    def __init__(self, path: str) -> None:
        self.path = path

    def _folder(self) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        return system, root

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = self._folder()
        name, starts = f"part-{uuid.uuid4().hex}.warc.gz", array("q", [0])
        hidden = f"{root}/_{name}"
        with system.open_output_stream(hidden, compression=None) as file:
            for batch in iterator:
                for record in batch.column(0):
                    packed = zlib.compress(record.as_buffer(), wbits=GZIP)
                    file.write(packed)
                    starts.append(starts[-1] + len(packed))
        if len(starts) == 1:
            system.delete_file(hidden)
            return Written("")
        with system.open_output_stream(starts_path(f"{root}/{name}")) as file:
            file.write(starts.tobytes())
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = self._folder()
        names = [m.name for m in messages if m and m.name]
        with ThreadPoolExecutor() as pool:
            list(pool.map(lambda name: system.move(f"{root}/_{name}", f"{root}/{name}"), names))

    def abort(self, messages: list[Written | None]) -> None:
        """Nothing to undo: hidden archives are never read."""


class WarcReader(DataSourceReader):
    """Reads the archives in a folder; see ``read_archive``."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))
        self.wanted = {column: set(values) for column, values in json.loads(options.get("only", "{}")).items()}
        if unknown := self.wanted.keys() - HEADERS.keys():
            raise ValueError(f"no columns of headers: {sorted(unknown)}")

    def partitions(self) -> list[InputPartition]:
        """Ranges of bytes of the archives with a list of starts, and the other archives whole."""
        system, root = fs.FileSystem.from_uri(self.path)
        files = {f.path: f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file and f.size}
        found = []
        for path, file in files.items():
            if file.base_name[0] in "._":
                continue
            step = self.split_bytes if starts_path(path) in files else 0
            ranges = [(at, at + step) for at in range(0, file.size, step)] if step else [None]
            found += [InputPartition((path, r)) for r in ranges]
        return found

    def _records(self, system: fs.FileSystem, file: pa.NativeFile, path: str, part: tuple[int, int] | None) -> Iterator[dict]:
        if part is None:
            stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 20)
            return read_records(stream, self.wanted, self.payloads)
        with system.open_input_file(starts_path(path)) as listed:
            starts = array("q", listed.read())
        first, last = (bisect_left(starts, at, hi=len(starts) - 1) for at in part)
        return read_packed(io.BufferedReader(file, 1 << 20), starts[first : last + 1], self.wanted, self.payloads)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        path, part = partition.value
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(path) as file:
            rows, size = [], 0
            for row in self._records(system, file, path, part):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``, and ``df.write.format("warc").mode("append").save(folder)``.

    Reading has the options ``only``, the wanted values of header columns as a JSON object of lists,
    ``payloads``, which leaves payloads out if false, and ``splitBytes``, how much of a compressed
    archive a task reads. Writing takes one binary column of whole records.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self):
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite or [f.dataType.typeName() for f in schema] != ["binary"]:
            raise ValueError("archives can only be added to a folder, from one binary column of whole records")
        return WarcWriter(self.options["path"])


def read_archive(
    spark: SparkSession,
    path: str,
    only: Mapping[str, Sequence[str]] | None = None,
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """The records of all archives in a folder that Python can open on every executor.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``payload_digest``, ``refers_to``,
    ``payload_bytes``, ``payload``. ``only`` gives the wanted values of any of the first five, as in
    ``{"record_type": ["response"]}``; other records are skipped while reading.
    """
    spark.dataSource.register(WarcDataSource)
    options = {"only": json.dumps({c: list(v) for c, v in (only or {}).items()}), "payloads": payloads, "splitBytes": split_bytes}
    return spark.read.format("warc").options(**options).load(path)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new stored folder, read it back, and return what each record says."""
    path = stored_path(spark, f"page_archive_{uuid.uuid4().hex}")
    write_archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    records = read_archive(spark, path, only={"record_type": ["response", "revisit"]})

    def page(column: str) -> Column:
        return F.substring_index(F.col(column), ":", -1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
