import gzip
import hashlib
import io
import json

import pytest

from tests.llm import corpora
from wearline.llm import warc
from wearline.llm.warc_records import CorruptArchiveError, format_record, read_records

PAGES = "page_id bigint, url string, html string"


def make_third_party_records(count):
    """Build synthetic records that mimic a third-party WARC writer, one with a folded header."""
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\ncontent-length: 2\r\n\r\nhi"
    texts = [corpora.generate_prose(seed, 200).encode() for seed in range(count - 1)]
    return [
        warcinfo + b"\r\n\r\n",
        *(format_record({"WARC-Type": "resource"}, t) for t in texts),
    ]


def round_trip(pages_df, base_dir):
    spark = pages_df.sparkSession
    warc.write_archives(pages_df, f"{base_dir}/whole files")
    warc.normalise(spark, f"{base_dir}/whole files", f"{base_dir}/indexed")
    return warc.read_archives(spark, f"{base_dir}/indexed").collect()


@pytest.mark.parametrize("large", [False, True])
def test_round_trip_stores_duplicate_payloads_as_revisits(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    pages = [
        *(
            (page_id, "é" * 50, None if page_id == 3 else 3)
            for page_id in range(20, 2, -1)
        ),
        (3, "é" * 50, None),
        (None, "é" * 50, None),
        (30, "x" * 99, None),
        (31, "x" * 99, None),
        (32, None, None),
        (33, "", None),
        (-34, warc_like_payload, None),
        (35, warc_like_payload, -34),
        (36, corpora.generate_prose(1, 200_000), None),
    ]
    urls = {3: None, 4: "http://example.com/ä b\r\nWARC-Type: forged"}
    rows = [
        (page_id, urls.get(page_id, "http://example.com/?a=%20"), html)
        for page_id, html, _ in pages
    ]
    actual = round_trip(
        corpora.with_conflicting_columns(spark.createDataFrame(rows, PAGES)), tmp_path
    )

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            page_id,
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    assert corpora.to_sorted_tuples(
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload,
            r.payload_bytes,
            r.payload_digest,
        )
        for r in actual
    ) == corpora.to_sorted_tuples(make_expected_row(*page) for page in pages)
    assert {row.url for row in actual} == {
        None,
        "http://example.com/?a=%20",
        "http://example.com/%C3%A4%20b%0D%0AWARC-Type:%20forged",
    }


def test_normalise_writes_one_indexed_gzip_member_per_record(
    spark, tmp_path, monkeypatch
):
    records = make_third_party_records(30)
    source = tmp_path / "in"
    target = tmp_path / "out"
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (source / "plain.warc").write_bytes(b"".join(records))
    report = warc.normalise(spark, str(source), str(target)).collect()
    assert [(row.n_records, row.error) for row in report] == [(30, None)] * 3

    for archive in target.glob("*.warc.gz"):
        content = archive.read_bytes()
        lines = (
            archive.with_name(archive.name + warc.INDEX_SUFFIX).read_text().splitlines()
        )
        members = [
            content[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, lines)
        ]
        assert (
            list(map(gzip.decompress, members)) == records
            and b"".join(members) == content
        )

    monkeypatch.setattr(warc, "SPLIT_BYTES", 3000)
    assert warc.read_archives(spark, str(target)).count() == 90
    warcinfo_rows = warc.read_archives(
        spark, str(target), where="record_type = 'warcinfo'"
    ).collect()
    assert [row.payload for row in warcinfo_rows] == [b"hi"] * 3


def test_normalise_reports_corrupt_archives_and_recovers_complete_records(
    spark, tmp_path
):
    # Both archives are deliberately corrupted.
    valid_archive = b"".join(make_third_party_records(200))
    source = tmp_path / "in"
    source.mkdir()
    (source / "cut.warc.gz").write_bytes(gzip.compress(valid_archive)[:30_000])
    (source / "junk.warc").write_bytes(valid_archive + b"not a record")
    truncated, malformed = (
        warc.normalise(spark, str(source), f"{tmp_path}/out")
        .orderBy("source")
        .collect()
    )
    assert 0 < truncated.n_records < 200 and truncated.error
    assert malformed.n_records == 200 and "not a record" in malformed.error
    assert (
        warc.read_archives(spark, f"{tmp_path}/out").count()
        == truncated.n_records + 200
    )


@pytest.mark.parametrize(
    "rest",
    [
        b"",
        b"\r\n",
        b"Content-Length: -1\r\n\r\n",
        b"Content-Length: 999999999999\r\n\r\nx",
    ],
)
def test_rejects_incomplete_records(rest):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(b"WARC/1.1\r\n" + rest)))


def test_rejects_content_length_with_too_many_digits():
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(
                io.BytesIO(b"WARC/1.1\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n")
            )
        )


def test_header_values_overflowing_int64_are_null(spark, tmp_path):
    # Synthetic records with header values at and above the int64 limit.
    int64_max = (1 << 63) - 1
    revisit_headers = {"WARC-Type": "revisit", "Content-Type": "application/http"}
    records = [
        format_record(
            revisit_headers | {warc.PAGE_ID: value},
            f"HTTP/1.1 200 OK\r\nContent-Length: {value}\r\n\r\n".encode(),
        )
        for value in (int64_max, int64_max + 1, "9" * 5000)
    ]
    (tmp_path / "odd.warc").write_bytes(b"".join(records))
    warc.normalise(spark, f"{tmp_path}/odd.warc", f"{tmp_path}/out")
    records_df = warc.read_archives(spark, f"{tmp_path}/out").orderBy("offset")
    actual = records_df.select("page_id", "payload_bytes").collect()
    assert actual == [(int64_max, int64_max), (None, None), (None, None)]


def test_unfolds_multiline_headers():
    (record,) = read_records(io.BytesIO(make_third_party_records(1)[0]))
    assert record.fields["x-note"] == "one two"


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGES), tmp_path) == []
