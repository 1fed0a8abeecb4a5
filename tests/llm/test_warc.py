"""Test web archive round trips on synthetic pages, and ZIP directory parsing against zipfile."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from kerbside.llm import warc, zip_directory
from kerbside.llm.queries import archived_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table

FAKE_RECORD_MARKERS = "PK\x05\x06\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages(spark, rows):
    return table(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, rng, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    contents = {
        "empty": b"",
        "a/é.warc": rng.randbytes(600_000),
        "small": b"x",
        "b": b"ab" * 9000,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = FAKE_RECORD_MARKERS.encode()
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(name, content, zipfile.ZIP_DEFLATED if i > 1 else None)
    assert (b"PK\x06\x06" in buffer.getvalue()[-200:]) == zip64

    file = pa.BufferReader(buffer.getvalue())
    members = list(zip_directory.list_members(file))
    assert {
        m.name: b"".join(zip_directory.stream_member(file, m)) for m in members
    } == contents
    assert [member.size for member in members] == list(map(len, contents.values()))
    for truncated in (
        b"",
        b"PK\x05\x06",
        buffer.getvalue()[:-50],
        buffer.getvalue()[9:],
    ):
        with pytest.raises(ValueError):
            list(zip_directory.list_members(pa.BufferReader(truncated)))


@pytest.mark.usefixtures("any_size")
def test_archived_pages_returns_record_metadata_for_every_page(spark, rng, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        FAKE_RECORD_MARKERS,
        prose(rng, 500_000),
        *["<p>common</p>"] * 30,
    ]
    texts += [f"<p>{number % 25}</p>" for number in range(40)]
    urls = [
        None,
        "",
        "https://a.example/é b\r\nWARC-Type: x",
        "http://www.b.example/?q#f",
    ]
    rows = [
        (n, rng.choice(urls), text)
        for n, text in zip(rng.sample(range(-99, 99), 79), texts)
    ]
    rows += rows[:9]
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(
        archived_pages(spark, str(tmp_path)).drop("url").collect(), expected
    )


def test_payloads_round_trip_through_valid_wacz_packages(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "long enough" if n % 2 else "short")
        for n in range(20)
    ]
    rows += [(None, None, "long enough"), (None, None, "without an id")]
    settings = warc.ArchiveSettings(revisit_from_bytes=6, package_records=3)
    warc.write_packages(make_pages(spark, rows), str(tmp_path), settings)
    for path in tmp_path.glob("packages/*.wacz"):
        with zipfile.ZipFile(path) as package:
            record_count = gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC/1.1\r\n"
            )
            assert (
                record_count
                == len(package.read("indexes/index.cdxj").splitlines())
                <= 3
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    (tmp_path / "packages" / "left-by-a-lost-task.wacz").write_bytes(b"half a package")

    records_df = warc.read_packages(warc.list_committed_packages(spark, str(tmp_path)))
    actual = warc.resolve_revisits(records_df).collect()
    assert sum(row.record_type == "revisit" for row in actual) == 10
    expected = [(page_id, html) for page_id, _, html in rows]
    assert_same_rows([(row.page_id, row.payload.decode()) for row in actual], expected)


def test_reads_third_party_package_via_compressed_index(spark, tmp_path):
    def write_package(folder: str, digest: bytes) -> None:
        record = (
            b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\n"
            b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
        ) % base64.b32encode(digest)
        entry = json.dumps(
            {"filename": "two.warc", "offset": "4", "length": str(len(record))}
        )
        index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
            f"a)/ 2020 {entry}".encode()
        )
        (tmp_path / folder).mkdir()
        with zipfile.ZipFile(tmp_path / folder / "a crawl.wacz", "w") as package:
            package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
            package.writestr("archive/one.warc", b"never read")
            package.writestr("archive/two.warc", b"skip" + record)

    def read_records(folder: str) -> list:
        records_df = warc.read_packages(
            warc.find_packages(spark, str(tmp_path / folder))
        )
        return records_df.select("page_id", "record_type", "payload").collect()

    write_package("sound", hashlib.sha1(b"hello").digest())
    assert read_records("sound") == [(None, "resource", b"hello")]
    write_package("damaged", hashlib.sha1(b"hullo").digest())
    with pytest.raises(PythonException, match="fails its digest"):
        read_records("damaged")


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
