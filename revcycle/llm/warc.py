"""Write web pages to WARC archives and read archives back, damaged ones included.

Every record is a gzip member of its own.  The reader checks each record; where
a check fails it goes on at the next byte that starts a valid member (or, in
uncompressed archives, a valid version line), so damage costs only the records
that it touches.  What no record covers can be listed as byte gaps.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored anew each time.
SMALLEST_REVISIT = 100
#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 28
#: Compressed archives are read in ranges of so many bytes.
RANGE_BYTES = 1 << 26
READ_BYTES = 1 << 20

GZIP_START, VERSION = b"\x1f\x8b\x08", b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "archive string, archive_bytes long"
RECORDS = """archive string, offset long, length long, record_type string, record_id string, uri string,
    refers_to string, payload_digest string, payload_bytes long, payload binary"""


def first_copies(pages: DataFrame) -> DataFrame:
    """Add ``first_id``: for a page whose payload an earlier id has too, the smallest such id; else null.

    Payloads of fewer than 100 bytes never count as copies.  Only ids and
    digests are grouped; the pages are joined by their own ids and digests, so a
    payload that very many pages share is spread over tasks, and rows that share
    an id are told apart.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.drop("first_id").withColumn("digest", F.sha2(payload, 256))
    digests = pages.where(F.octet_length(payload) >= SMALLEST_REVISIT).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("page_id <> first_id").select("page_id", "digest", "first_id").distinct()
    return pages.join(copies, ["page_id", "digest"], "left").drop("digest")


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["first_id"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " else c for c in page["url"])
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['first_id']}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as records; returns ``archive`` and ``archive_bytes``.

    ``folder`` must be new and one that all executors reach; pyarrow opens it.
    Each attempt of a task writes archives of its own, and only those of the
    attempts that counted are listed, so lost executors leave no record twice.
    A null ``html`` is an empty payload, a null ``url`` leaves its field out,
    rows with equal ids give a record each, and other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
        row = next(rows, None)
        while row is not None:
            name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
            with store.open_output_stream(f"{top}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    member = zlib.compressobj(wbits=31)
                    size += out.write(member.compress(_record(row, date)) + member.flush())
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "archive_bytes": [size]})

    spark = pages.sparkSession
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top)
    first_copies(pages.select("page_id", "url", "html")).mapInArrow(write, ARCHIVES).write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


class _Archive:
    """Bytes of an archive by position, read a stretch at a time."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def read(self, at: int, size: int) -> bytes:
        if not self.start <= at <= at + size <= self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(size, READ_BYTES))
        return self.held[at - self.start : at - self.start + size]

    def find(self, mark: bytes, at: int, upto: int) -> int:
        """Where ``mark`` next starts at or after ``at`` and before ``upto``; ``upto`` if nowhere."""
        while at < upto:
            found = self.read(at, READ_BYTES).find(mark)
            if found >= 0:
                return min(at + found, upto)
            at += READ_BYTES - len(mark) + 1
        return upto

    def member(self, at: int) -> tuple[bytes, int]:
        """The unpacked gzip member at a position, and where it ends."""
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            packed = self.read(at, 1 << 16)
            if not packed:
                raise ValueError("cut short")
            parts.append(unpack.decompress(packed))
            at += len(packed) - len(unpack.unused_data)
        return b"".join(parts), at

    def plain(self, at: int) -> tuple[bytes, int]:
        """The uncompressed record at a position, and where it ends."""
        head = self.read(at, 1 << 16)
        size = head.find(b"\r\n\r\n") + 4
        end = at + size + int(_fields(head[:size])["content-length"]) + 4
        if end > self.size:
            raise ValueError("cut short")
        return self.read(at, end - at), end


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _parse(record: bytes) -> dict:
    """Fields of a record; ValueError if its version, length or payload digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields.get("content-length", -1))
    if not head.startswith(VERSION) or size < 0 or rest[size:] != b"\r\n\r\n":
        raise ValueError("no whole record")
    payload, http = rest[:size], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind != "revisit" and digest.startswith("sha256:") and digest[7:] != hashlib.sha256(payload).hexdigest():
        raise ValueError("wrong payload digest")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest.removeprefix("sha256:") or None,
        "payload_bytes": int(http.get("content-length", len(payload))) if kind == "revisit" else len(payload),
        "payload": payload,
    }


def salvage(archive: _Archive, start: int, end: int) -> Iterator[dict]:
    """All valid records that begin in a range of an archive, with ``offset`` and ``length``."""
    packed = archive.read(0, 2) == GZIP_START[:2] or archive.find(GZIP_START, 0, READ_BYTES) < archive.find(VERSION, 0, READ_BYTES)
    mark, take = (GZIP_START, archive.member) if packed else (VERSION, archive.plain)
    at = archive.find(mark, start, end)
    while at < end:
        try:
            record, after = take(at)
            yield _parse(record) | {"offset": at, "length": after - at}
        except (ValueError, KeyError, zlib.error):
            after = at + 1
        at = archive.find(mark, after, end)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every valid record of the archives named in ``archive``, with its place.

    Compressed archives are read in ranges, side by side.  Uncompressed ones are
    read in one go, as a page may hold text that looks like a record.  Without
    ``payloads`` the payload is null.  Missing header fields are null.
    """
    schema = pa.schema(
        [pa.field(n, t) for n, t in zip(
            ("archive", "offset", "length", "record_type", "record_id", "uri", "refers_to", "payload_digest", "payload_bytes", "payload"),
            (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()),
        )]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["archive"])
            with store.open_input_file(path) as file:
                rows, held = [], 0
                for record in salvage(_Archive(file), row["start"], row["end"]):
                    held += len(record["payload"]) if payloads else 64
                    rows.append(record | {"archive": row["archive"]} | ({} if payloads else {"payload": None}))
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    step = F.when(F.col("archive").endswith(".gz"), F.lit(RANGE_BYTES)).otherwise(F.greatest("archive_bytes", F.lit(1)))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("archive_bytes") - 1, F.lit(0)), step.cast("long")))
    ranges = archives.select("archive", "archive_bytes", step.alias("step"), starts.alias("start"))
    ranges = ranges.select("archive", "start", F.least("archive_bytes", F.col("start") + F.col("step")).alias("end"))
    # A range is a tiny row, so Spark would put all of them into one task unless told how many there are.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)


def byte_gaps(records: DataFrame, archives: DataFrame) -> DataFrame:
    """``archive``, ``start`` and ``end`` of all bytes that no valid record covers."""
    ends = archives.select("archive", F.col("archive_bytes").alias("offset"), F.lit(0).cast("long").alias("length"))
    places = records.select("archive", "offset", "length").unionByName(ends)
    before = F.lag(F.col("offset") + F.col("length"), 1, 0).over(Window.partitionBy("archive").orderBy("offset", "length"))
    return places.select("archive", before.alias("start"), F.col("offset").alias("end")).where("start < end")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives in a folder, listed by Spark."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return files.select(F.col("path").alias("archive"), F.col("length").alias("archive_bytes"))
