import base64
import gzip
import hashlib
import io
import json

import pytest
from pyspark.errors import PythonException

from moundline.llm import warc
from moundline.llm.warc_records import read_records
from moundline.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns

# Synthetic pages and URLs. One payload mimics a WARC record, and one URL attempts header injection.
FAKE_RECORD_TEXT = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (7, "http://a.example/7", "<p>é</p>"),
    (3, "http://a.example/3 b\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://a.example/none", "<p>é</p>"),
    (4, None, None),
    (5, "http://a.example/5", ""),
    (6, "http://a.example/6", FAKE_RECORD_TEXT),
    (6, "http://a.example/6", FAKE_RECORD_TEXT),
    (8, "http://a.example/8", "long " * 600_000),
]


def make_external_record(block):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: one\r\n two\r\n"
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def round_trip(spark, base_dir, pages, **options):
    pages_df = create_literal_df(
        spark, pages, "page_id long, url string, html string"
    ).coalesce(2)
    streams_dir = str(base_dir / "the streams")
    archives_dir = f"file:{base_dir}/the archives"
    warc.write_pages(with_conflicting_columns(pages_df), streams_dir, **options)
    manifest = warc.normalise_archives(spark, streams_dir, archives_dir)
    assert sum(row.n_records for row in manifest.collect()) == len(pages)
    return warc.read_archives(
        warc.read_index(spark, archives_dir), archives_dir, 300
    ).collect()


def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, at_scale
):
    records = round_trip(spark, tmp_path, PAGES)
    records_by_page = {record.fields.get("page-id"): record for record in records}
    original_page_ids = {
        page_key: record.fields.get("refers-to-page-id")
        for page_key, record in records_by_page.items()
    }
    assert len(records) == len(PAGES)
    assert original_page_ids == {
        "7": "3",
        None: "3",
        "5": "4",
        "3": None,
        "4": None,
        "6": None,
        "8": None,
    }
    for page_id, _, html in PAGES:
        page_key, payload = page_id and str(page_id), (html or "").encode()
        record, digest = (
            records_by_page[page_key],
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        assert record.fields["warc-payload-digest"] == f"sha1:{digest}"
        assert record.http_fields["content-length"] == str(len(payload))
        expected = (
            ("revisit", b"") if original_page_ids[page_key] else ("response", payload)
        )
        assert (record.record_type, record.payload) == expected
    assert (
        records_by_page["7"].fields["warc-refers-to"]
        == records_by_page["3"].fields["warc-record-id"]
    )
    assert records_by_page["3"].url == "http://a.example/3%20b%0D%0AWARC-Type:%20forged"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records = round_trip(spark, tmp_path, PAGES[:5], min_revisit_bytes=1)
    revisit_page_ids = {
        row.fields.get("page-id") for row in records if row.record_type == "revisit"
    }
    assert revisit_page_ids == {"7", None}


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


def test_normalise_writes_one_gzip_member_per_record_and_is_idempotent(spark, tmp_path):
    records = [
        make_external_record(block)
        for block in (b"", bytes(range(256)), FAKE_RECORD_TEXT.encode())
    ]
    warc_bytes = b"".join(records)
    source = tmp_path / "in"
    target = tmp_path / "out"
    for crawl, chunks in {
        "one": [warc_bytes],
        "two": [warc_bytes[:99], warc_bytes[99:]],
    }.items():
        (source / crawl).mkdir(parents=True)
        (source / crawl / "same.warc.gz").write_bytes(
            b"".join(map(gzip.compress, chunks))
        )
    warc.normalise_archives(spark, str(source), str(target))
    output_files = {path.name: path.read_bytes() for path in target.iterdir()}
    assert len(output_files) == 4
    for index_path in target.glob(f"*{warc.INDEX_SUFFIX}"):
        entries = map(json.loads, index_path.read_text().splitlines())
        members = (
            output_files[e["archive"]][e["offset"] :][: e["length"]] for e in entries
        )
        assert list(map(gzip.decompress, members)) == records
    warc.normalise_archives(spark, str(source), str(target))
    assert {path.name: path.read_bytes() for path in target.iterdir()} == output_files


def test_truncated_archive_raises_without_publishing_output(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(make_external_record(b"text") * 9)[:-12]
    )
    with pytest.raises(PythonException):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/cut*"))


def test_unfolds_multiline_header_fields():
    (record,) = read_records(io.BytesIO(make_external_record(b"text")))
    assert (record.fields["x-note"], record.content()) == ("one two", ({}, b"text"))


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        b"WARC/1.0\r\nA: b\r\n",
        b"WARC/1.0\r\n\r\n",
        make_external_record(b"long text")[:-9],
    ],
)
def test_rejects_malformed_records(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))
