"""Web archives: round trips, and packages read with and without ZIP64."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pytest

from basketry.llm import archives, jobs


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(pages: dict[int, str | None]) -> set[tuple]:
    keeper = {text or "": max(p for p, t in pages.items() if (t or "") == (text or "")) for text in pages.values()}
    rows = set()
    for page, text in pages.items():
        own = keeper[text or ""]
        rows.add((page, len((text or "").encode()), digest(text), *(("response", None) if own == page else ("revisit", own))))
    return rows


# Pages made up for the test.
PAGES = {
    1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "a\r\n\r\nb", 6: "a\r\n\r\nb\r\n\r\n", 7: "<p>é</p>", -8: "WARC/1.1\r\n\r\n", 2**60 + 1: "WARC/1.1\r\n\r\n", 9: "x" * 3_000_000,
}


@pytest.mark.parametrize("package_bytes", [1 << 28, 400])
def test_pages_come_back(spark, scratch, monkeypatch, package_bytes):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", package_bytes)
    monkeypatch.setattr(archives, "RANGE_BYTES", 500)
    rows = [(p, f"http://example.com/{p}\r\nWARC-Type: x é", t, "x") for p, t in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2)
    packages = archives.write_packages(pages, f"{scratch}/packages")
    assert packages.count() > 2 if package_bytes == 400 else packages.count() <= 2
    records = archives.read_records(packages).collect()
    number = {r.record_id: r for r in records}
    assert len(records) == len(PAGES) == len(number)
    for page, text in PAGES.items():
        record = number[archives.page_urn(page)]
        assert record.target_uri == f"http://example.com/{page}%0D%0AWARC-Type:%20x%20%C3%A9"
        if record.record_type == "response":
            assert bytes(record.payload) == (text or "").encode() and record.intact
        else:
            assert record.payload is None and number[record.refers_to].payload_digest == record.payload_digest


def test_job_returns_what_equal_pages_share(spark, scratch):
    spark.createDataFrame([(p, None, t) for p, t in PAGES.items()], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert set(map(tuple, jobs.archive_pages(spark, scratch).collect())) == expected(PAGES)


def test_job_on_odd_pages(spark, odd):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    found = list(map(tuple, jobs.archive_pages(spark, odd).collect()))
    assert len(found) == len(pages) and set(found) == expected(pages)


def test_missing_and_repeated_ids_and_no_pages(spark, scratch):
    rows = [(None, None, "a"), (1, None, "a"), (None, None, "b"), (None, None, "b"), (2, None, "c"), (2, None, "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = archives.read_records(archives.write_packages(pages, f"{scratch}/a"), payload=False).collect()
    found = sorted((r.record_id, r.payload_digest == digest("a"), r.record_type) for r in records)
    assert found == [
        ("<urn:page:1>", True, "response"), ("<urn:page:2>", False, "response"), ("<urn:page:2>", False, "response"),
        ("<urn:page:none>", False, "response"), ("<urn:page:none>", False, "response"), ("<urn:page:none>", True, "revisit"),
    ]
    assert archives.read_records(archives.write_packages(pages.limit(0), f"{scratch}/b")).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directories_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    files = {"archive/a.warc": b"x" * 50, "é.txt": b"", "indexes/i.cdx": b"none\n" * 20}
    with zipfile.ZipFile(file, "w") as package:
        for name, data in files.items():
            package.writestr(name, data)
        package.comment = b"a comment"
    found = archives.members(file)
    assert {m.name: archives._at(file, m.start, m.size) for m in found} == files and all(m.stored for m in found)
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.members(io.BytesIO(b"plain"))


def test_a_changed_payload_is_noticed():
    whole = archives.gzip.decompress(
        archives._record("response", {"WARC-Payload-Digest": f"sha1:{digest('abc')}"}, "text/html", b"abc")
    )
    assert archives.parse_record(whole)[6] is True
    assert archives.parse_record(whole.replace(b"abc", b"abd"))[6] is False
