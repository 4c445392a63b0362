"""Keep web pages as WARC records in ZIP packages, and read single records out of such packages.

A package is a ZIP file of stored (not deflated) members: ``archive/data.warc.gz``, whose records are
compressed one by one, and ``indexes/index.cdxj``, which tells where each record begins. As stored
members are plain byte ranges of the package, a reader parses the ZIP directories, looks up the index
and then reads just the ranges it wants. Packages beyond 4 GB or 65,535 members have ZIP64 directories.

Tasks reach the packages through the file system of their folder, so it must be one that all executors share.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task starts another package when one reaches this size.
PACKAGE_BYTES = 1 << 30
#: Neighbouring records are fetched together up to this size, and a task reads about so many such ranges.
RANGE_BYTES, RANGES_IN_TASK = 4 << 20, 8
_WARC, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
          "intact boolean, payload binary")


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path)) if ":" in path else (pa.fs.LocalFileSystem(), path)


def _record_id(page_id: int | None) -> str:
    """A URN that holds the page's id (a version 8 UUID), or a random one for a page without."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id % (1 << 64)
    return f"<urn:uuid:{uuid.UUID(int=8 << 76 | bits >> 62 << 64 | 2 << 62 | bits % (1 << 62))}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>"))
    if value.version != 8:
        return None
    bits = (value.int >> 64) % 4 << 62 | value.int % (1 << 62)
    return bits - (bits >> 63 << 64)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit that refers to the page with the same payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x1F\x7F]", lambda c: f"%{ord(c[0]):02X}", url)
    if original is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(original)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n") + deflate.flush()


class _Package:
    """A package being written, as a stream: sizes follow the data, so nothing is written twice."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.zip"
        system, path = _file_system(self.path)
        self.file = system.open_output_stream(path)
        self.package = zipfile.ZipFile(self.file, "w", allowZip64=True)
        self.member = self.package.open(zipfile.ZipInfo(_WARC), "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, url: str | None, record: bytes) -> None:
        self.member.write(record)
        self.index.append(json.dumps({"url": url, "offset": self.size, "length": len(record)}))
        self.size += len(record)

    def close(self) -> tuple[str, int, int]:
        self.member.close()
        self.package.writestr(_INDEX, "\n".join(self.index))
        self.package.close()
        self.file.close()
        return self.path, len(self.index), self.size


def write_packages(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) into new packages in ``folder``; returns
    one row per package: path, records, bytes.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at least
    ``least_revisit_bytes`` bytes, the one with the largest page_id is a response and the others revisit it.
    Repeated rows each get a record; those that repeat the largest page_id are all responses, and so are
    equal pages if none has an id. Other columns are ignored.

    A package counts once it is in the returned list, which Spark commits as a table: what a failed or
    repeated task has left in the folder is never read.
    """
    date = f"{datetime.datetime.now(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    originals = rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(originals, "digest", "left").select(
        "page_id", "url", "payload", F.unhex("digest").alias("digest"),
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, digest, original = (x.as_py() for x in row)
                package = package or _Package(folder)
                package.add(url, _record(page_id, url, payload, base64.b32encode(digest).decode(), original, date))
                if package.size >= package_bytes:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*done) if done else ((), (), ()), (pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])

    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    written = f"{folder}/packages-{uuid.uuid4().hex}"
    rows.mapInArrow(run, "path string, records long, bytes long").write.parquet(written)
    return pages.sparkSession.read.schema("path string, records long, bytes long").parquet(written)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its length, from the central directory."""
    tail_at = max(0, size - 65557)  # the end record, behind it a comment of up to 65,535 bytes
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06", 0, len(tail) - 18)
    while end >= 0 and end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):  # the true values are in the ZIP64 end record
        file.seek(tail_at + end - 20)
        mark, _, at = struct.unpack("<4sLQ", file.read(16))
        if mark == b"PK\x06\x07":
            file.seek(at)
            length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, names, extras, notes = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, of just those fields that are full above
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width:]
        if method == 0:
            found[name] = header, packed
        at += 46 + names + extras + notes
    return found


def _data_start(file: BinaryIO, header: int) -> int:
    file.seek(header)
    mark, names, extras = struct.unpack("<4s22xHH", file.read(30))
    if mark != b"PK\x03\x04":
        raise ValueError("a ZIP member is not where the directory says")
    return header + 30 + names + extras


def _ranges(file: BinaryIO, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges that hold whole WARC records, from the package's index, or else whole archive members."""
    members = stored_members(file, size)
    archives = {name: (_data_start(file, header), length) for name, (header, length) in members.items() if name.endswith(".warc.gz")}
    if len(archives) != 1 or _INDEX not in members:
        yield from archives.values()
        return
    base = next(iter(archives.values()))[0]
    header, length = members[_INDEX]
    file.seek(_data_start(file, header))
    start = end = 0
    for line in file.read(length).splitlines():
        entry = json.loads(line)
        if entry["offset"] != end or end - start >= RANGE_BYTES:
            if end > start:
                yield base + start, end - start
            start = entry["offset"]
        end = entry["offset"] + entry["length"]
    if end > start:
        yield base + start, end - start


def _inflated(file: BinaryIO, start: int, length: int) -> Iterator[bytes]:
    """The records in a byte range, each decompressed."""
    file.seek(start)
    rest = b""
    while length or rest:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not rest:
                rest = file.read(min(length, 1 << 20))
                length -= len(rest)
                if not rest:
                    raise ValueError("a WARC record is cut off")
            parts.append(inflate.decompress(rest))
            rest = inflate.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(record: bytes, with_payload: bool) -> tuple | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    size, digest, original = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None
    if fields["warc-type"] == "revisit":  # the record has the headers only, which tell the size of the whole payload
        size, digest, original, payload = int(_fields(http)["content-length"]), stated, _page_id(fields["warc-refers-to"]), None
    return (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], size, digest, original,
            digest == stated, payload if with_payload else None)


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The response and revisit records of packages (path), one row each.

    payload is null for revisits, whose payload is that of the page in refers_to, and for all records
    without ``with_payload``. intact tells whether a response's payload has the digest that was written
    with it. Line ends and other control characters in a url come back percent-encoded.
    """
    size = "path string, start long, length long"
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = _file_system(path)
                with system.open_input_file(local) as file:
                    found = list(_ranges(file, file.size()))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array([r[0] for r in found], pa.int64()),
                                                  pa.array([r[1] for r in found], pa.int64())], ["path", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                system, local = _file_system(path)
                with system.open_input_file(local) as file:
                    rows, held = [], 0
                    for record in _inflated(file, start, length):
                        if row := _parsed(record, with_payload):
                            rows.append(row)
                            held += len(row[-1] or b"")
                        if held > RANGE_BYTES or len(rows) >= 1000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), kinds)], names)

    total = packages.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first() if "bytes" in packages.columns else None
    spread = packages.select("path").repartition(min(10_000, max(1, total[0] if total else packages.count())))
    ranges = spread.mapInArrow(locate, size)
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, (total[1] if total else 0) // (RANGE_BYTES * RANGES_IN_TASK))
    return ranges.repartition(int(tasks)).mapInArrow(read, RECORD)
