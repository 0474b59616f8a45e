"""All WARC records here are synthetic, and some are intentionally malformed."""

import base64
import gzip
import hashlib
import json
import uuid
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import markup, warc, warc_format, warc_streams
from tallyhouse.session import create_local_df
from tests.llm.corpora import sorted_rows, random_text, with_conflicting_columns

PAGE = """<html lang="fr"><head><title>Caf&eacute;</title><base href="/docs/"><meta name=robots content="none">
<script>var end = "</p>";</script></head><body><!-- <p>hidden --><p>Un <b>é</b>té,
long.<br>Fin <a title="a > b" href="next?a=1&amp;b=2">&lt;suite&gt;</a>"""
TEXT = "Café\nUn été, long.\nFin <suite>"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(
    name: str,
    payload: bytes,
    headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://site.example/{name}\r\nX-Note: one\r\n two\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def derive(spark, *records):
    return warc.build_derivatives(
        with_conflicting_columns(
            create_local_df(spark, [(raw,) for raw in records], "record binary")
        )
    ).collect()


def parse_header_fields(header: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.strip().split("\r\n")[1:])


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    metadata, conversion = derive(
        spark, record("a", PAGE.encode(), "Content-Type: text/html\r\nVia: 1\r\nVia: 2")
    )
    for row in metadata, conversion:
        assert parse_header_fields(row.header).items() >= {
            ("WARC-Type", row.warc_type),
            ("WARC-Record-ID", row.record_id),
            ("WARC-Refers-To", "<urn:test:a>"),
            ("WARC-Target-URI", "http://site.example/a"),
            ("WARC-Date", "2024-05-06T07:08:09Z"),
            ("WARC-Source-Payload-Digest", sha1(PAGE.encode())),
            ("WARC-Block-Digest", sha1(row.content.encode())),
            ("Content-Length", str(len(row.content.encode()))),
        }
        assert row.source_verified and row.problem is None
    assert (
        parse_header_fields(metadata.header)["WARC-Concurrent-To"]
        == conversion.record_id
        != metadata.record_id
    )
    assert (
        conversion.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, '<urn:test:a>#conversion').urn}>"
    )
    assert conversion.content == TEXT

    parsed_metadata = json.loads(metadata.content)
    assert ["X-Note", "one two"] in parsed_metadata.pop("warc_headers")
    assert parsed_metadata == {
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [["Content-Type", "text/html"], ["Via", "1"], ["Via", "2"]],
        "title": "Café",
        "language": "fr",
        "metas": [{"name": "robots", "content": "none"}],
        "links": [{"tag": "a", "url": "http://site.example/docs/next?a=1&b=2"}],
    }


def test_payloads_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress(PAGE.encode("latin-1"))
    chunked = b"a\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        compressed[:10],
        len(compressed) - 10,
        compressed[10:],
    )
    headers = "Content-Type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip"
    assert derive(spark, record("a", chunked, headers))[1].content == TEXT


@pytest.mark.parametrize(
    ("encoding", "codec"), [("br", "brotli"), ("zstd", "zstd"), ("gzip", "gzip")]
)
def test_compressed_payload_decodes_unless_truncated_or_oversized(
    encoding, codec, monkeypatch
):
    text = random_text("packed", 40_000)
    compressed = pa.compress(text.encode(), codec, asbytes=True)
    assert warc_streams.decode_payload(compressed, encoding, "text/plain") == text
    with pytest.raises(ValueError):
        warc_streams.decode_payload(compressed[:-9], encoding, "text/plain")
    monkeypatch.setattr(warc_streams, "MAX_PAYLOAD_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        warc_streams.decode_payload(compressed, encoding, "text/plain")


@pytest.mark.parametrize("written_as", ["cp1252", "utf-8-sig", "utf-16"])
def test_declared_latin_1_follows_browser_decoding_rules(written_as):
    assert (
        warc_streams.decode_payload(
            "“été”".encode(written_as), None, "text/html; charset=iso-8859-1"
        )
        == "“été”"
    )


def test_verifies_digests_across_algorithms_and_encodings(spark):
    rows = [
        (
            f"{algorithm}:{encode(hashlib.new(algorithm.replace('-', ''), b'data').digest()).decode()}",
            data,
        )
        for algorithm in ("md5", "SHA-1", "sha256", "sha512")
        for encode in (base64.b16encode, base64.b32encode)
        for data in (b"data", b"other")
    ]
    digests_df = create_local_df(
        spark, [*rows, ("crc:1", b""), (None, b"")], "digest string, data binary"
    )
    actual = digests_df.select(
        warc_format.digest_matches(digests_df.digest, digests_df.data)
    ).collect()
    assert [row[0] for row in actual] == [True, False] * 8 + [None, None]


def test_handles_malformed_and_edge_case_records(spark):
    large_record = record("long", b"<p>word " * 300_000)
    both_types = ["metadata", "conversion"]
    # Each case is (record, derivative types, source_verified, whether a problem is reported).
    cases = [
        (None, [None], None, True),
        (b"", [None], None, True),
        (large_record[:900], [None], None, True),
        (record("asked", b"", kind="request"), [], None, False),
        (
            record("image", b"\x89PNG", "Content-Type: image/png"),
            ["metadata"],
            True,
            False,
        ),
        (
            record(
                "junk", b"junk", "Content-Type: text/html\r\nContent-Encoding: gzip"
            ),
            ["metadata"],
            True,
            True,
        ),
        (
            record("altered", b"one!").replace(b"one!", b"two!"),
            both_types,
            False,
            False,
        ),
        (
            record("garbled", b"\xff", "Content-Type: text/plain; charset=hex"),
            both_types,
            True,
            False,
        ),
        *[
            (raw, both_types, True, False)
            for raw in (record("empty", b""), large_record, large_record)
        ],
    ]
    rows = derive(spark, *(case[0] for case in cases))
    expected = [
        (kind, verified, has_problem)
        for _, kinds, verified, has_problem in cases
        for kind in kinds
    ]
    assert [
        (row.warc_type, row.source_verified, bool(row.problem)) for row in rows
    ] == expected
    assert rows[-1] == rows[-3] and rows[-1].content.count("word") == 300_000
    assert derive(spark) == []


def test_files_round_trip(spark, tmp_path):
    # A WARC record embedded in a payload must not be parsed as a separate record.
    records = [
        record(f"r{n}", f"<p>{n} é".encode() + record("inner", b"") * (n % 2))
        for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(
        records[0] + b"stray\r\n" + b"".join(records[1:3])
    )
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    (tmp_path / "in/cut.warc.gz").write_bytes(gzip.compress(records[0])[:15])

    derivatives_df = warc.build_derivatives(
        warc.read_records(spark, str(tmp_path / "in"))
    )
    assert derivatives_df.filter("problem IS NOT NULL").count() == 2
    expected = sorted(
        (row.header + row.content).encode()
        for row in derivatives_df.collect()
        if row.header
    )
    warc.write_derivatives(derivatives_df, str(tmp_path / "out"))
    assert len(expected) == 12
    assert (
        sorted(
            row.record
            for row in warc.read_records(spark, str(tmp_path / "out")).collect()
        )
        == expected
    )


def test_stream_records_matches_read_records_regardless_of_splits(spark, tmp_path):
    payloads = [
        bytes(range(256)) * n + record("inner", b"WARWARC/") * (n % 3)
        for n in range(60)
    ]
    records = [record(f"r{n}", payload) for n, payload in enumerate(payloads)]
    for name in "a", "b 100%":
        (tmp_path / f"{name}.warc").write_bytes(b"stray\r\n" + b"".join(records)[:-99])
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50001")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    streamed = warc.stream_records(session, str(tmp_path)).collect()
    assert len(streamed) == 4 * len(records) + 2
    assert sorted_rows(streamed) == sorted_rows(
        warc.read_records(spark, str(tmp_path)).collect()
    )

    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(records[0])[:15])
    with pytest.raises(Exception, match="FAILED_READ_FILE.*cut.warc.gz"):
        warc.stream_records(session, str(tmp_path / "cut.warc.gz")).collect()


@given(
    st.sampled_from(["http://a.test", "https://a.test:80/b/c?d#e", "x", ""]),
    st.text("/a.?#;: \t", max_size=7),
)
def test_resolve_links_matches_urljoin(base, target):
    assert list(markup.resolve_links(base, [target])) == [urljoin(base, target.strip())]


@pytest.mark.parametrize(
    "scrap",
    [
        "<a ",
        "<script>",
        "<!--",
        "<a b='",
        '<a b=" ',
        "<title ",
        "&#",
        "<nav>",
        "<a b =",
    ],
)
def test_unclosed_markup_is_parsed_in_linear_time(scrap):
    page = markup.strip_non_rendered("kept " + scrap * 100_000)
    assert markup.extract_visible_text(markup.strip_boilerplate(page)).startswith(
        "kept"
    )
    assert not markup.extract_title(page) and not markup.declared_language(page)
