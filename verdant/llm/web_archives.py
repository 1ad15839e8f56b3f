"""Web archives packed in ZIP files: write WARC records, and read them back by byte range.

Each ZIP file holds two members, both stored without compression of their own:

* ``archive/data.warc.gz``: WARC records, each compressed by itself;
* ``indexes/index.cdxj``: for each record a key and its place in that member.

So a reader needs the directory at the end of the file, the index, and then
only the bytes of the records it wants.  Nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import stored, text_or_empty
from verdant.session import fresh_dir, read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Compressed bytes of records after which a task goes on with a new archive.
ARCHIVE_BYTES = 128_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Spark writes local ones as ``file:/...``."""
    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


# --- ZIP directory


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: where its local header stands, how long its data are, and whether they are stored as is."""

    header: int
    size: int
    is_stored: bool


def _read_at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError("the ZIP file ends too early")
    return data


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """Members by name, from the central directory, in ZIP64 form where sizes ask for it."""
    size = file.size()
    tail = _read_at(file, start := max(0, size - 65_557), size - start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of a ZIP directory found")
    count, length, offset = struct.unpack_from("<HLL", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        signature, _, end = struct.unpack("<4sLQ", _read_at(file, start + at - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory has no locator")
        count, length, offset = struct.unpack_from("<QQQ", _read_at(file, end, 56), 32)
    directory, at, members = _read_at(file, offset, length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name, extra, comment = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        title = directory[at + 46 : at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        # The ZIP64 field holds those of the three numbers that didn't fit, in this order.
        field, end = at + 46 + name, at + 46 + name + extra
        while field + 4 <= end:
            kind, n = struct.unpack_from("<HH", directory, field)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, field + 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            field += 4 + n
        members[title] = Member(header, packed, method == 0)
        at = end + comment
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if not member.is_stored:
        raise ValueError("the member is compressed, so its parts can't be read by range")
    header = _read_at(file, member.header, 30)
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


# --- WARC records


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": name(refers_to)}
        payload = b""
    fields |= {"Content-Type": "text/html", "Content-Length": len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda key: int(found) if (found := fields.get(key, "")[len("<urn:page:") : -1]) else None
    payload = rest[: int(fields["Content-Length"])]
    is_response = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if is_response else fields["WARC-Payload-Digest"][5:]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": len(payload) if is_response else int(fields["WARC-Payload-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per page to ZIP files in ``folder``; the result lists the files (``path``).

    Of pages with the same payload, the one with the largest ``page_id`` is
    written in full and the others refer to it.  Rows that repeat that page are
    written in full too.  A null payload counts as empty.  A task that runs
    again writes a new file, and only the files of tasks that ended are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", text_or_empty("html").alias("payload"))
    pages = pages.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    newest = pages.groupBy("digest").agg(F.max("page_id").alias("newest"))
    is_newest = F.col("page_id").eqNullSafe(F.col("newest"))
    pages = pages.join(newest, "digest").withColumn("refers_to", F.when(~is_newest, F.col("newest"))).drop("newest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            system, place = _located(path)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            lines, at = [], 0
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < ARCHIVE_BYTES:
                        digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                        payload = row["payload"].encode()
                        record = _record(row["page_id"], row["url"], payload, digest, row["refers_to"], date)
                        packed = gzip.compress(record, mtime=0)
                        member.write(packed)
                        lines.append(f"{row['page_id']} {json.dumps({'offset': at, 'length': len(packed)})}\n")
                        at += len(packed)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(lines))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(pages.mapInArrow(write, "path string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the ZIP files listed in ``archives`` (``path``), each read by its own byte range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch.column("path")):
            system, place = _located(path)
            with system.open_input_file(place) as file:
                members = zip_members(file)
                index = _read_at(file, data_start(file, members[INDEX]), members[INDEX].size)
                start, held, size = data_start(file, members[RECORDS]), [], 0
                for line in index.splitlines():
                    entry = json.loads(line.split(b" ", 1)[1])
                    held.append(_parsed(gzip.decompress(_read_at(file, start + entry["offset"], entry["length"]))))
                    size += held[-1]["payload_bytes"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, READ_SCHEMA)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, READ_SCHEMA)

    columns = (
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and return each record without its payload."""
    archives = write_archives(read_table(spark, data_dir, "pages"), fresh_dir(spark, "web-archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
