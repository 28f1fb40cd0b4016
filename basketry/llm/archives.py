"""Web pages as WARC records in ZIP packages, read back by range.

A package is a ZIP file that holds ``archive/data.warc.gz`` as it is, not
compressed again, and an index with each record's place in it. To read records,
Spark first reads the packages' directories and indexes, which gives one small row
for each record. These rows are spread over tasks by where the records lie, and
each task reads its ranges of the packages. Nothing is unpacked to disk.

Pages with equal content are stored once: the page with the largest id is a
``response``, and the others are ``revisit`` records that refer to it.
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
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.files import create_folder, open_for_reading, open_for_writing
from basketry.session import shared_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 28
RANGE_BYTES = 1 << 23  # records that start in one such part of a package are read by one task
ROWS_AT_ONCE = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, intact boolean"
)


# --- Writing -------------------------------------------------------------------------


def _record(kind: str, fields: dict[str, str | None], content_type: str, content: bytes) -> bytes:
    """One record, compressed on its own so that it can be read on its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    head = "\r\n".join([*lines, f"Content-Type: {content_type}", f"Content-Length: {len(content)}", "\r\n"])
    return gzip.compress(head.encode() + content + b"\r\n\r\n", 6, mtime=0)


def page_urn(page: int | str | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def page_number(urn: Column) -> Column:
    """The page id in a record's id; null for a page without one."""
    return F.nullif(F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")


class Package:
    """A ZIP package that is being written."""

    def __init__(self, file: str, date: str):
        self.file, self.date = file, date
        self.output = open_for_writing(file)
        self.zip = zipfile.ZipFile(self.output, "w")
        self.archive = self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.bytes, self.entries = 0, []
        self._add(_record("warcinfo", self._fields(None, f"<urn:uuid:{uuid.uuid4()}>"), "application/warc-fields", b"format: WARC File Format 1.1\r\n"))

    def _fields(self, uri: str | None, record_id: str) -> dict[str, str | None]:
        return {"WARC-Record-ID": record_id, "WARC-Date": self.date, "WARC-Target-URI": uri}

    def _add(self, record: bytes) -> None:
        self.archive.write(record)
        self.bytes += len(record)

    def add_page(self, page: str | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: str | None) -> None:
        """A page with its content, or, where that is None, with the page it ``refers_to``."""
        uri = None if url is None else re.sub(r"[^!-~]", lambda m: quote(m[0], errors="replace"), url)
        fields = self._fields(uri, page_urn(page)) | {"WARC-Payload-Digest": f"sha1:{digest}"}
        kind = "response" if payload is not None else "revisit"
        if payload is None:
            fields |= {"WARC-Refers-To": page_urn(refers_to), "WARC-Profile": SAME_PAYLOAD}
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        start = self.bytes
        self._add(_record(kind, fields, "application/http;msgtype=response", http + (payload or b"")))
        entry = {"url": uri, "digest": f"sha1:{digest}", "filename": ARCHIVE.split("/")[1], "offset": str(start), "length": str(self.bytes - start)}
        self.entries.append(f"{uri or '-'} {re.sub('[^0-9]', '', self.date)[:14]} {json.dumps(entry)}\n")

    def close(self) -> pd.DataFrame:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(sorted(self.entries)), zipfile.ZIP_DEFLATED)
        self.zip.close()
        self.output.close()
        return pd.DataFrame({"file": [self.file], "records": [len(self.entries)], "bytes": [self.bytes]})


def write_packages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html", date: datetime | None = None
) -> DataFrame:
    """Write a record for each row of ``pages``; (file, records, bytes) of each package in ``folder``.

    Among rows with equal content those with the largest id are responses, and
    all others revisit it. Null content is empty, and a missing id is below all
    others. A null url leaves the record without one. ``folder`` must be one
    that all executors share. Only packages in the result count: a task that had
    to run again leaves its first ones unused.
    """
    shared_dir(pages.sparkSession)
    create_folder(folder)
    moment = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package = None
        for frame in frames:
            for row in frame.itertuples():
                package = package or Package(f"{folder}/{uuid.uuid4().hex}.wacz", moment)
                digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                package.add_page(row.id, row.url, row.payload, digest, row.size, row.keeper)
                if package.bytes >= PACKAGE_BYTES:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    plain = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url).cast("string").alias("url"), body.alias("payload"), F.sha1(body).alias("digest"))
    repeated = plain.groupBy("digest").agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    first = F.col("keeper").isNull() | F.col("id").eqNullSafe(F.col("keeper"))
    marked = plain.join(repeated.hint("shuffle_hash"), "digest", "left").select(
        # As text, since pandas would round large numbers in a column that has nulls.
        F.col("id").cast("string").alias("id"),
        F.col("keeper").cast("string").alias("keeper"),
        "url",
        "digest",
        F.octet_length("payload").cast("long").alias("size"),
        F.when(first, F.col("payload")).alias("payload"),
    )
    return marked.mapInPandas(write, "file string, records long, bytes long").checkpoint()


# --- Reading -------------------------------------------------------------------------


class Member(NamedTuple):
    """A file inside a package: ``size`` bytes from ``start`` on, as they are if ``stored``."""

    name: str
    stored: bool
    start: int
    size: int


def _at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file: BinaryIO) -> list[Member]:
    """The files inside a package, from its central directory; ZIP64 packages included."""
    length = file.seek(0, 2)
    tail_start = max(0, length - 65_557 - 20)  # the end record, its longest comment, and the ZIP64 locator before it
    tail = _at(file, tail_start, length - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    size, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        size, start = struct.unpack("<QQ", _at(file, end64 + 40, 16))
    directory, at, found = _at(file, start, size), 0, []
    while directory[at : at + 4] == b"PK\1\2":
        method, packed, whole, names, extras, comment = struct.unpack_from("<10xH8xIIHHH", directory, at)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        at += 46 + names
        extra, at = directory[at : at + extras], at + extras + comment
        place = 0
        while place + 4 <= len(extra):
            tag, width = struct.unpack_from("<HH", extra, place)
            if tag == 1:  # holds, in this order, those of the numbers that need 64 bits
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, place + 4))
                whole, packed, header = (next(wide) if n == 0xFFFFFFFF else n for n in (whole, packed, header))
            place += 4 + width
        skipped = sum(struct.unpack("<HH", _at(file, header + 26, 4)))
        found.append(Member(name, method == 0, header + 30 + skipped, packed))
    return found


def record_places(file: BinaryIO) -> Iterator[tuple[int, int]]:
    """(start, length) of each record in a package, from its indexes."""
    found = members(file)
    archives = {m.name.rsplit("/", 1)[-1]: m for m in found if m.name.startswith("archive/") and m.name.endswith((".warc", ".warc.gz"))}
    indexes = [m for m in found if m.name.startswith("indexes/") and m.name.endswith((".cdx", ".cdxj", ".cdx.gz"))]
    if packed := [m.name for m in archives.values() if not m.stored]:
        raise ValueError(f"archives must be stored as they are to be read by range: {packed}")
    if archives and not indexes:
        raise ValueError("the package has archives but no index")
    for index in indexes:
        data = _at(file, index.start, index.size)
        data = data if index.stored else zlib.decompress(data, -15)
        for line in (gzip.decompress(data) if index.name.endswith(".gz") else data).splitlines():
            if b"{" in line:
                entry = json.loads(line[line.index(b"{") :])
                yield archives[entry["filename"]].start + int(entry["offset"]), int(entry["length"])


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple:
    """The values of ``RECORD`` and the payload. A revisit has no payload, but the size of the one it stands for."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, http = rest[: int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(head)
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        size, intact, payload = int(http["content-length"]) if "content-length" in http else None, None, None
    else:
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size, intact, digest = len(payload), digest in (None, own), own
    return fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, size, intact, payload


def read_records(packages: DataFrame, payload: bool = True) -> DataFrame:
    """All indexed records of ``packages`` (file, bytes): the columns of ``RECORD`` and, if asked for, ``payload``.

    ``payload_digest`` is the SHA-1 of the whole content in base 32, and
    ``intact`` says whether it is the one that the record names; it is null for
    revisits, which have no content of their own.
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for frame in frames for name in frame["file"]):
            with open_for_reading(name) as file:
                places = pd.DataFrame(record_places(file), columns=["start", "length"], dtype="int64")
            yield places.assign(file=name)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in schema.split(", ")]
        file, opened = None, None
        for frame in frames:
            rows, held = [], 0
            for name, start, length in zip(frame["file"], frame["start"], frame["length"]):
                if name != opened:
                    if file:
                        file.close()
                    file, opened = open_for_reading(name), name
                rows.append(parse_record(_at(file, start, length))[: len(names)])
                held += length if payload else 0
                if len(rows) == ROWS_AT_ONCE or held > RANGE_BYTES:
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
        if file:
            file.close()

    schema = RECORD + (", payload binary" if payload else "")
    total = packages.agg(F.sum("bytes")).first()[0] or 0
    places = packages.select("file").mapInPandas(find, "file string, start long, length long")
    part = F.floor(F.col("start") / RANGE_BYTES)
    # The rows are small, but each stands for a record: so many tasks, whatever the rows' size.
    spread = places.repartition(int(total // RANGE_BYTES) + 1, "file", part).sortWithinPartitions("file", "start")
    return spread.mapInPandas(read, schema)
