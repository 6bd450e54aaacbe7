"""Web archives in ZIP packages: writing them, and reading single records out of them.

A package is a ZIP file whose members are stored, not compressed: WARC data with one gzip member
per record, and an index with each record's place. The reader finds the members through the ZIP
directory at the end of the file (ZIP64 included) and then reads just the byte ranges it needs,
so nothing is unpacked and a package may lie in any store that allows ranged reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored
from pitchline.session import run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of packed records after which a package is closed.
PACKAGE_BYTES = 32 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

Read = Callable[[int, int], bytes]


class Member(NamedTuple):
    offset: int
    size: int


def _zip64(extra: bytes, wanted: list[int]) -> list[int]:
    """The values that do not fit the directory's 32 bits, from the entry's ZIP64 field."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            large = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(large) if value == 0xFFFFFFFF else value for value in wanted]
        extra = extra[4 + size :]
    return wanted


def stored_members(read: Read, size: int) -> dict[str, Member]:
    """Where the stored members of a ZIP file of ``size`` bytes begin, and how long they are.
    ``read(offset, length)`` returns a byte range of the file."""
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    length, begin = struct.unpack_from("<II", tail, end + 12)
    locator = tail[max(0, end - 20) : end]
    if locator[:4] == b"PK\x06\x07":
        wide = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        length, begin = struct.unpack_from("<QQ", wide, 40)
    directory, at, members = read(begin, length), 0, {}
    while at < len(directory):
        method, packed, plain, names, extras, comments, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        plain, packed, offset = _zip64(extra, [plain, packed, offset])
        if method == 0:
            local_names, local_extras = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = Member(offset + 30 + local_names + local_extras, plain)
        at += 46 + names + extras + comments
    return members


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in {**headers, "Content-Length": str(len(block))}.items() if value is not None]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _record_id(page_id: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def page_record(page_id: object, url: str | None, html: str | None, response_id: object = None, revisit: bool = False) -> bytes:
    """One page as a gzip member. A revisit leaves out the payload and names the page that has it."""
    payload = (html or "").encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Page-ID": None if page_id is None else str(page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(response_id),
            "WARC-Refers-To-Page-ID": None if response_id is None else str(response_id),
            "WARC-Payload-Length": str(len(payload)),
        }
    return _record(headers, _HTTP if revisit else _HTTP + payload)


def build_package(records: list[tuple[str, bytes]]) -> bytes:
    """A package of ``(url, record)`` pairs."""
    out, index, offset = io.BytesIO(), [], 0
    for url, record in records:
        index.append(f"{url} 19700101000000 " + json.dumps({"offset": str(offset), "length": str(len(record)), "filename": "data.warc.gz"}))
        offset += len(record)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(DATA), b"".join(record for _, record in records))
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return out.getvalue()


def read_package(read: Read, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a package: headers, and the payload without the HTTP headers."""
    members = stored_members(read, size)
    data = members[DATA]
    for line in read(*members[INDEX]).decode().split("\n"):
        if not line:
            continue
        place = json.loads(line.split(" ", 2)[2])
        raw = gzip.decompress(read(data.offset + int(place["offset"]), int(place["length"])))
        head, _, block = raw.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        _, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
        yield headers, payload


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)

        def close(records: list[tuple[str, bytes]]) -> pa.RecordBatch:
            # A repeated task writes new files; only those of the task that counts are listed.
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(build_package(records))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(records)], pa.int64())], names=["package", "n_records"])

        records, size = [], 0
        for batch in batches:
            for page_id, url, html, response_id, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                record = page_record(page_id, url, html, response_id, revisit)
                records.append(((url or "-").replace(" ", "%20").replace("\r", "%0D").replace("\n", "%0A"), record))
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        for package in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(package)
            with store.open_input_file(path) as file:
                rows: list[tuple] = []
                size = 0
                for headers, payload in read_package(lambda offset, length, f=file: f.read_at(length, offset), file.size()):
                    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
                    length = int(headers["WARC-Payload-Length"]) if revisit else len(payload)
                    rows.append((headers.get("WARC-Page-ID"), headers.get("WARC-Target-URI"), None if revisit else payload, length, digest, headers["WARC-Type"], headers.get("WARC-Refers-To-Page-ID")))
                    size += len(payload)
                    if size >= PACKAGE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; return the
    packages with their numbers of records.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest id
    (null last, then by url) carries it, and the others are revisits that refer to it. Of rows
    that are equal throughout, one counts as the first. A null html is an empty payload. Other
    columns are not archived. ``folder`` must be one that all executors reach.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    digest = F.sha1(F.coalesce("html", F.lit("")))
    seen = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes).groupBy(digest.alias("digest"), "page_id", "url").agg(F.count("*").alias("n"))
    seen = seen.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url", "n")).alias("first"), F.sum("n").alias("total")).where("total > 1")
    # Stored, both tables have a known size, so small ones reach the pages without moving them.
    seen = stored(seen, "web_archive_repeats")
    doubled = stored(seen.where("first.n > 1"), "web_archive_doubled")
    joined = pages.withColumn("own", digest).join(seen, F.col("own") == F.col("digest"), "left")
    is_first = F.coalesce(F.col("page_id").eqNullSafe(F.col("first.page_id")) & F.col("url").eqNullSafe(F.col("first.url")), F.lit(False))
    marked = joined.select("page_id", "url", "html", F.col("first.page_id").alias("response_id"), (F.col("digest").isNotNull() & ~is_first).alias("revisit"), (is_first & (F.col("first.n") > 1)).alias("again"))
    # Equal rows are counted and written out again, so that just one of them is the response.
    own = (digest == F.col("digest")) & pages["page_id"].eqNullSafe(F.col("first.page_id")) & pages["url"].eqNullSafe(F.col("first.url"))
    copies = pages.join(doubled, own, "left_semi").groupBy("page_id", "url", "html").agg(F.count("*").alias("n"))
    copies = copies.select("page_id", "url", "html", F.col("page_id").alias("response_id"), F.explode(F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: i > 1)).alias("revisit"))
    marked = marked.where("not again").drop("again").unionByName(copies)
    return stored(marked.mapInArrow(_write(folder), "package string, n_records long"), "web_archive_packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages listed in the column ``package``: ``page_id`` and
    ``refers_to`` as text, ``url``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` (SHA-1 in base 32) and ``record_type``."""
    schema = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    # A task for each package: their names are short, so Spark would put them all into one.
    return packages.select("package").repartition(max(packages.count(), 1)).mapInArrow(_read, schema)
