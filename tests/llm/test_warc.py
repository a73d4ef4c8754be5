"""Tests for WARC processing. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import json
from base64 import b32encode
from collections import Counter
from itertools import chain, islice, repeat

import pytest

from cellwave.llm.warc import (
    derive_records_from_files,
    derive_records,
    read_archives,
    write_archives,
)
from cellwave.llm.warc_format import (
    RECORD_DELIMITER,
    read_records_from_chunks,
    read_records,
    parse_http_response,
    decode_payload,
)
from tests.llm.support import generate_text, with_clashing_columns
from tests.support.session import override_conf

PAGE_HTML = "<title>Café</title><h1>Über</h1><script>x</script><p>a <a href='/b?c&amp;d'>link</a>"
HTML_CONTENT_TYPE_HEADER = b"Content-Type: text/html\r\n"


def sha1_digest(content):
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body, headers=HTML_CONTENT_TYPE_HEADER):
    return b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + body


def record(record_id, block, warc_type="response", more=""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://site.example/{record_id}\r\n"
        f"{more}content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, *contents):
    archives_df = spark.createDataFrame(
        list(enumerate(contents)), "archive int, content binary"
    )
    return derive_records(with_clashing_columns(archives_df.coalesce(1))).collect()


def parse_warc_record(row):
    header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1_digest(rest[:-4]) == row.block_digest
    return fields, rest[:-4]


def test_derived_records_preserve_response_id_headers_and_digests(spark):
    block = make_http_response(
        PAGE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER + b"Set-Cookie: a\r\nSet-Cookie: b\r\n\tfolded\r\n",
    )
    digests = f"WARC-Block-Digest: {sha1_digest(block)}\r\nWARC-Payload-Digest: {sha1_digest(PAGE_HTML.encode())}\r\n"
    rows = collect_derived_records(
        spark, record(0, b"GET /", "request") + record(1, block, more=digests)
    )
    (metadata_fields, metadata), (text_fields, text) = map(parse_warc_record, rows)
    for row, fields in zip(rows, (metadata_fields, text_fields)):
        assert (row.position, row.source_intact, row.error) == (1, True, None)
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert fields["WARC-Target-URI"] == "http://site.example/1"
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert fields["WARC-Source-Payload-Digest"] == sha1_digest(PAGE_HTML.encode())
    assert (metadata_fields["WARC-Type"], text_fields["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert text.decode() == "Über\na link"
    metadata = json.loads(metadata)
    assert metadata["conversion"] == text_fields["WARC-Record-ID"] != rows[0].record_id
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b folded"],
    ]
    assert ["WARC-Block-Digest", sha1_digest(block)] in metadata["warc_headers"]
    assert (metadata["status"], metadata["title"], metadata["links"]) == (
        200,
        "Café",
        ["/b?c&d"],
    )


@pytest.mark.parametrize(
    "headers, body",
    [
        (b"Content-Type: text/plain; charset=ISO-8859-1\r\n", b"\xe9\x80"),
        (b"Content-Type: text/plain; charset=nonsense\r\n", "é€".encode()),
        (b"Content-Type: text/plain; charset=hex\r\n", b"\xe9\x80"),
        (b"", "é€".encode("utf-16")),
        (b"Content-Encoding: gzip\r\n", gzip.compress("é€".encode(), mtime=0)),
        (
            b"Transfer-Encoding: chunked\r\n",
            b"1\r\n\xc3\r\n4;x\r\n\xa9\xe2\x82\xac\r\n0\r\n\r\n",
        ),
        (b"Transfer-Encoding: chunked\r\n", "é€".encode()),
    ],
)
def test_decodes_response_bodies(headers, body):
    assert (
        decode_payload(parse_http_response(make_http_response(body, headers))[1])
        == "é€"
    )


def test_reports_corrupt_records_and_continues_reading(spark):
    valid = record(1, make_http_response(b"WARC/1.0\r\n in a body"))
    bad_digest = record(
        2,
        make_http_response(b"x"),
        more=f"WARC-Payload-Digest: {sha1_digest(b'y')}\r\n",
    )
    unreadable = record(
        3,
        make_http_response(
            b"x", HTML_CONTENT_TYPE_HEADER + b"Content-Encoding: gzip\r\n"
        ),
    ) + record(4, b"dns")
    contents = (
        b"junk\nmore\n" + valid + valid[:-9],
        gzip.compress(valid) + b"\x1f\x8bx",
        bad_digest,
    )
    rows = collect_derived_records(spark, *contents, unreadable)
    assert [
        (row.archive, row.warc_type, row.source_intact, bool(row.error)) for row in rows
    ] == [
        ("0", None, None, True),
        ("0", "metadata", None, False),
        ("0", "conversion", None, False),
        ("0", None, None, True),
        ("1", "metadata", None, False),
        ("1", "conversion", None, False),
        ("1", None, None, True),
        ("2", "metadata", False, False),
        ("2", "conversion", False, False),
        ("3", "metadata", None, True),
        ("3", "metadata", None, True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 300_000)
    empty_record = record(2, make_http_response(b""))
    image_record = record(
        3, make_http_response(b"\x89PNG", b"Content-Type: image/png\r\n")
    )
    rows = collect_derived_records(
        spark,
        None,
        b"",
        record(1, make_http_response(long_text.encode())),
        empty_record + empty_record,
        image_record,
    )
    text_rows = [row for row in rows if row.warc_type == "conversion"]
    assert [parse_warc_record(row)[1].decode() for row in text_rows] == [
        long_text,
        "",
        "",
    ]
    assert len(rows) == 7 and text_rows[1].record == text_rows[2].record
    assert collect_derived_records(spark) == []


def test_archive_round_trip_is_lossless(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    members = [
        gzip.compress(record(i, make_http_response(f"{PAGE_HTML}{i}".encode())))
        for i in range(9)
    ]
    (tmp_path / "crawl" / "a.warc.gz").write_bytes(b"".join(members))
    records_df = derive_records(read_archives(spark, str(tmp_path / "crawl")))
    write_archives(records_df, str(tmp_path / "derived"), records_per_file=4)
    for warc_type in ("metadata", "conversion"):
        files = sorted(tmp_path.glob(f"derived/warc_type={warc_type}/*.gz"))
        expected = [
            bytes(row.record)
            for row in records_df.collect()
            if row.warc_type == warc_type
        ]
        assert b"".join(
            gzip.decompress(file.read_bytes()) for file in files
        ) == b"".join(expected)
        assert [len(list(read_records(file.read_bytes()))) for file in files] == [
            4,
            4,
            1,
        ]


def test_streaming_read_matches_whole_file_read(spark, tmp_path):
    bodies = [
        PAGE_HTML.encode(),
        record(8, b"a") + record(9, b"b"),
        bytes(range(256)) * 999,
        b"",
    ]
    records = [
        record(
            i,
            make_http_response(body),
            more=f"WARC-Payload-Digest: {sha1_digest(body)}\r\n",
        )
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "by record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "at-once.warc.gz").write_bytes(gzip.compress(b"".join(records[::-1])))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    with override_conf(spark, "spark.sql.files.openCostInBytes", "0"):
        rows = derive_records_from_files(spark, str(tmp_path)).collect()
    assert Counter(rows) == Counter(
        derive_records(read_archives(spark, str(tmp_path))).collect()
    )
    assert [row.source_intact for row in rows] == [True] * 24


def test_reads_unbounded_archive_lazily():
    first, middle, _ = (record(1, b"block") * 3).split(RECORD_DELIMITER)
    records = read_records_from_chunks(chain([first], repeat(middle)))
    assert [warc_record.body for warc_record in islice(records, 5)] == [b"block"] * 5


def test_streaming_read_of_truncated_file_raises_or_reports_error(spark, tmp_path):
    records = record(1, make_http_response(b"")), record(
        2, make_http_response(generate_text(0, 50_000).encode())
    )
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-99])
    with pytest.raises(Exception, match="cut.warc.gz"):
        derive_records_from_files(spark, str(tmp_path)).collect()
    with override_conf(spark, "spark.sql.files.ignoreCorruptFiles", "true"):
        rows = derive_records_from_files(spark, str(tmp_path)).collect()
    assert [row.error for row in rows] == [None, None, "the archive is cut off"]
