"""Web archives (WARC) packaged in ZIP files: written from pages, read by range without extraction.

A package stores, uncompressed, an archive of single records (each compressed on
its own) and an index with their offsets.  A reader takes the places of both from
the ZIP directory, 64-bit fields included, and then fetches just the bytes of the
records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared_files import create, open_ranges
from starmart.session import materialize, scratch_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Records are fetched in ranges of about this many bytes.
RANGE_BYTES = 1 << 20
_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; with ``original`` a revisit of that page, which has no body."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _RESPONSE if original is not None else _RESPONSE + payload
    name = "" if page_id is None else page_id
    uri = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Target-URI: {uri}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            f"Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns ``path`` per package.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest ``page_id`` is stored and the others refer to it.  A NULL html is an
    empty payload; a NULL ``page_id`` never refers to another page.  The list has
    only packages of tasks that ended well.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload"))
    stored = (keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = keyed.join(stored, "digest", "left").select("page_id", "url", "payload", F.when(
        F.col("original") != F.col("page_id"), F.col("original")).alias("original"))

    def write(batches):
        path, package, entries, offset = f"{folder}/{uuid.uuid4().hex}.wacz", None, [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "original"))):
                if package is None:
                    file = create(path)
                    package = zipfile.ZipFile(file, "w", zipfile.ZIP_STORED)
                    member = package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
                data = gzip.compress(_record(*row), 2, mtime=0)
                member.write(data)
                entries.append(json.dumps({"page": row[0], "offset": offset, "length": len(data)}))
                offset += len(data)
        if package:
            member.close()
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(entries))
            package.close()
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return materialize(linked.mapInArrow(write, "path string"))


def member_start(file, member: zipfile.ZipInfo) -> int:
    """Where the bytes of a stored member begin: behind its local header."""
    if member.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{member.filename} is compressed; its records have no range of their own")
    head = file.read_at(30, member.header_offset)
    return member.header_offset + 30 + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little")


def _locate(batches):
    """Byte ranges of neighbouring records, from each package's directory and index."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_ranges(path) as file:
                members = {m.filename: m for m in zipfile.ZipFile(file).infolist()}
                start, index = member_start(file, members[ARCHIVE]), members[INDEX]
                lines = file.read_at(index.file_size, member_start(file, index)).splitlines()
            begin, lengths = start, []
            for number, entry in enumerate(map(json.loads, lines), 1):
                lengths.append(entry["length"])
                if sum(lengths) >= RANGE_BYTES or number == len(lines):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([begin]), pa.array([lengths], pa.list_(pa.int64()))],
                        ["path", "start", "lengths"])
                    begin, lengths = begin + sum(lengths), []


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parse(record: bytes) -> tuple:
    head, _, rest = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"])
    payload = None
    if fields["WARC-Type"] == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")), payload)


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``, each checked against its digest."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches):
        for batch in batches:
            for path, start, lengths in zip(*(batch[c].to_pylist() for c in ("path", "start", "lengths"))):
                with open_ranges(path) as file:
                    data, at, rows = file.read_at(sum(lengths), start), 0, []
                for length in lengths:
                    rows.append(_parse(data[at:at + length]))
                    at += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)

    ranges = packages.mapInArrow(_locate, "path string, start long, lengths array<long>")
    return ranges.repartition("path", "start").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to packages and list the records read back from them."""
    folder = scratch_path(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
