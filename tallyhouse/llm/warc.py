"""Web archive derivatives: a metadata record and a plain-text conversion record for each response.

Both reference their response in `WARC-Refers-To` and carry its URI, date and digests, and the metadata references
the conversion in `WARC-Concurrent-To`. Their ids are derived from the response's id, so a retried task or job writes
identical records. Reading, deriving and writing run in one pass without a shuffle, and only payloads go through Python.
"""

import io
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import markup, warc_streams
from tallyhouse.llm import warc_format as syntax
from tallyhouse.llm.batches import SLICE_SIZE, map_batches, map_column

_HTML_TYPES = ("text/html", "application/xhtml+xml")

# Streamed files are split on this delimiter, even inside a payload, and the pieces are reassembled before parsing.
_PIECE_SEPARATOR = "WARC/"

_RECORDS_SCHEMA = "file string, number bigint, record binary"

_PAYLOAD_TYPE = pa.struct(
    {
        "text": pa.string(),
        "problem": pa.string(),
        "unchunked": pa.binary(),
        "title": pa.string(),
        "language": pa.string(),
        "metas": pa.list_(pa.map_(pa.string(), pa.string())),
        "links": pa.list_(pa.struct({"tag": pa.string(), "url": pa.string()})),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per binary `record`, with its `file` and `number` in that file.

    Each task holds one raw file in memory and decompresses it one record at a time. If a gzipped file is corrupt,
    a null record represents the remainder. Use `stream_records` for files that do not fit in memory.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "content")
    )
    return map_batches(files_df, _iter_records_from_files, _RECORDS_SCHEMA)


def stream_records(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_records`, but for files of any size: each task holds only one batch of records at a time.

    Spark decompresses `.gz` files itself, so a corrupt one fails the job with an error naming the file. Plain files
    are split across tasks, so their pieces are shuffled: record boundaries can only be found sequentially.
    """
    pieces_df = spark.read.text(path, lineSep=_PIECE_SEPARATOR)
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary").alias("piece"),
    )
    uncompressed_df = pieces_df.where(~is_gzipped).select(
        *columns, F.monotonically_increasing_id().alias("scan_no")
    )
    sorted_df = uncompressed_df.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "scan_no"
    )
    combined_df = (
        pieces_df.where(is_gzipped).select(*columns).union(sorted_df.drop("scan_no"))
    )
    return map_batches(combined_df, _iter_records_from_pieces, _RECORDS_SCHEMA)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build derivative records, each with a `header` and `content`, from the responses in the `record` column.

    Every response produces a row whose `warc_type` is "metadata": JSON with all its WARC and HTTP headers, plus
    the title, meta elements and links of an HTML page. A response with an HTML or plain-text payload, even an empty
    one, also produces a "conversion" with its text. `source_verified` indicates whether the response matches its
    declared digests, and is null if it declares none.

    Other record types are skipped. A payload that cannot be decoded produces only metadata, with `problem` set; a
    null or malformed record produces a row with only `problem` set. Duplicate records produce duplicate rows.
    """
    sources_df = _with_metadata(_responses(records))
    has_text = F.col("text").isNotNull()
    concurrent_to_header = {
        "WARC-Concurrent-To": F.when(has_text, F.col("conversion_id"))
    }
    metadata = _build_derivative(
        "metadata", "application/json", F.col("json"), concurrent_to_header
    )
    conversion = _build_derivative(
        "conversion", "text/plain; charset=utf-8", F.col("text"), {}
    )
    derivatives = (
        F.when(~F.col("whole"), None)
        .when(has_text, F.array(metadata, conversion))
        .otherwise(F.array(metadata))
    )
    source_columns = (
        "refers_to",
        "target_uri",
        "source_payload_digest",
        "source_verified",
    )
    return sources_df.select(
        *(F.when(F.col("whole"), F.col(name)).alias(name) for name in source_columns),
        F.when(F.col("whole"), F.col("problem"))
        .otherwise("not a whole WARC record")
        .alias("problem"),
        F.inline_outer(derivatives),
    )


def write_derivatives(
    derivatives: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write WARC files to a new directory, partitioned into `warc_type=metadata` and `warc_type=conversion`."""
    records_df = derivatives.where("header IS NOT NULL").select(
        "warc_type", F.concat("header", "content")
    )
    records_df.write.partitionBy("warc_type").text(
        path, compression, lineSep=syntax.RECORD_END
    )


def _responses(records: DataFrame) -> DataFrame:
    """Parse records into `head`, `block` and the block's `http` message, keeping responses and malformed records.

    `whole` is false for malformed records.
    """
    messages_df = records.select(
        F.inline(F.array(syntax.split_message(F.col("record").cast("binary"))))
    )
    head, block = F.col("head"), F.col("block")
    with_length_df = messages_df.withColumn(
        "length", syntax.field(head, "Content-Length").try_cast("int")
    )
    is_valid = F.coalesce(
        head.startswith("WARC/") & F.col("length").between(0, F.length("body")),
        F.lit(False),
    )
    blocks_df = with_length_df.select(
        head,
        F.substr("body", F.lit(1), "length").alias("block"),
        is_valid.alias("whole"),
    )

    headerless_message = F.struct(F.lit("").alias("head"), block.alias("body"))
    http = F.when(
        F.startswith(block, F.lit(b"HTTP/")), syntax.split_message(block)
    ).otherwise(headerless_message)
    is_response = F.lower(syntax.field(head, "WARC-Type")) == "response"
    return blocks_df.where(is_response | ~F.col("whole")).withColumn("http", http)


def _with_metadata(responses: DataFrame) -> DataFrame:
    """Add the columns needed to build derivatives: ids, digests, the payload's `text`, and the metadata `json`."""
    head = F.col("head")
    http_head = F.col("http.head")
    body = F.col("http.body")
    header_names = ("content-type", "content-encoding", "transfer-encoding")
    target_uri = F.btrim(syntax.field(head, "WARC-Target-URI"), F.lit("<>")).alias(
        "target_uri"
    )
    raw_payload = F.struct(
        body,
        "target_uri",
        *(F.lower(syntax.field(http_head, name)).alias(name) for name in header_names),
    )
    parsed_df = responses.select("*", target_uri).withColumns(
        {
            "payload": map_column(
                raw_payload,
                _parse_payloads,
                from_arrow_type(_PAYLOAD_TYPE).simpleString(),
            ),
            "refers_to": F.coalesce(
                syntax.field(head, "WARC-Record-ID"),
                syntax.record_id(F.concat(head, F.sha1("block")), "response"),
            ),
            "date": syntax.field(head, "WARC-Date"),
            "block_digest": syntax.field(head, "WARC-Block-Digest"),
            "payload_digest": syntax.field(head, "WARC-Payload-Digest"),
        }
    )
    # Crawlers differ in whether the payload digest includes chunked transfer framing, so accept either form.
    payload_matches = (
        syntax.digest_matches(F.col("payload_digest"), payload)
        for payload in (body, F.col("payload.unchunked"))
    )
    block_matches = syntax.digest_matches(F.col("block_digest"), F.col("block"))
    metadata = F.struct(
        syntax.parse_header_fields(head).alias("warc_headers"),
        F.substring_index(http_head, "\n", 1).alias("http_status"),
        syntax.parse_header_fields(http_head).alias("http_headers"),
        *(f"payload.{name}" for name in ("title", "language", "metas", "links")),
    )
    return parsed_df.select(
        "*",
        "payload.text",
        "payload.problem",
        F.to_json(metadata).alias("json"),
        F.coalesce("payload_digest", syntax.digest(body)).alias(
            "source_payload_digest"
        ),
        F.least(block_matches, F.greatest(*payload_matches)).alias("source_verified"),
        *(
            syntax.record_id(F.col("refers_to"), warc_type).alias(f"{warc_type}_id")
            for warc_type in ("metadata", "conversion")
        ),
    )


def _build_derivative(
    warc_type: str, content_type: str, content: Column, extra_headers: dict[str, Column]
) -> Column:
    record_id = F.col(f"{warc_type}_id")
    header_fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Source-Block-Digest": F.col("block_digest"),
        "WARC-Source-Payload-Digest": F.col("source_payload_digest"),
        **extra_headers,
        "Content-Type": content_type,
        "WARC-Block-Digest": syntax.digest(content),
        "Content-Length": F.octet_length(content),
    }
    header = syntax.format_header("WARC/1.1", header_fields).alias("header")
    return F.struct(
        F.lit(warc_type).alias("warc_type"),
        record_id.alias("record_id"),
        header,
        content.alias("content"),
    )


def _parse_payloads(responses: pa.StructArray) -> pa.StructArray:
    return pa.array(
        map(_parse_payload, *(column.to_pylist() for column in responses.flatten())),
        _PAYLOAD_TYPE,
    )


def _parse_payload(
    body: bytes | None,
    address: str | None,
    content_type: str | None,
    encoding: str | None,
    transfer: str | None,
) -> dict:
    """Extract a payload's plain text, if any, along with the page metadata if it is HTML."""
    parsed = {}
    media_type = (content_type or "").partition(";")[0].strip()
    try:
        if "chunked" in (transfer or ""):
            body = parsed["unchunked"] = warc_streams.unchunked(body)
        if media_type in (*_HTML_TYPES, "text/plain"):
            parsed["text"] = warc_streams.decode_payload(body, encoding, content_type)
    except ValueError as error:
        return parsed | {"problem": str(error)}
    return (
        parsed | _parse_page(parsed["text"], address or "")
        if media_type in _HTML_TYPES
        else parsed
    )


def _parse_page(html: str, address: str) -> dict:
    page = markup.strip_non_rendered(html)
    tags = list(markup.iter_metadata_tags(page))
    base_urls = (
        attrs["href"] for name, attrs in tags if name == "base" and "href" in attrs
    )
    links = [
        (name, url)
        for name, attrs in tags
        if name != "base" and (url := attrs.get("href") or attrs.get("src"))
    ]
    resolved_urls = markup.resolve_links(
        next(markup.resolve_links(address, base_urls), address),
        (url for _, url in links),
    )
    return {
        "text": markup.extract_visible_text(page),
        "title": markup.extract_title(page),
        "language": markup.declared_language(page) or None,
        "metas": [list(attrs.items()) for name, attrs in tags if name == "meta"],
        "links": [(name, url) for (name, _), url in zip(links, resolved_urls)],
    }


def _iter_records_from_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            yield from _iter_numbered_records(
                path, io.BufferedReader(pa.BufferReader(content.as_buffer()))
            )


def _iter_records_from_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_path"].to_pylist(), batch["piece"].to_pylist())
    )
    for path, file_rows in groupby(rows, itemgetter(0)):
        file = warc_streams.JoinedFile(
            map(itemgetter(1), file_rows), _PIECE_SEPARATOR.encode()
        )
        yield from _iter_numbered_records(path, io.BufferedReader(file))


def _iter_numbered_records(path: str, file: io.BufferedReader) -> Iterator[dict]:
    def to_columns(records: dict[int, bytes | None]) -> dict:
        return {
            "file": [path] * len(records),
            "number": list(records),
            "record": list(records.values()),
        }

    batch, batch_bytes = {}, 0
    for number, record in enumerate(warc_streams.split_records(file)):
        batch[number], batch_bytes = record, batch_bytes + len(record or b"")
        if batch_bytes > SLICE_SIZE:
            yield to_columns(batch)
            batch, batch_bytes = {}, 0
    yield to_columns(batch)
