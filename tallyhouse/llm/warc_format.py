"""Column expressions for parsing and formatting WARC records (ISO 28500) and the HTTP responses they contain.

Both share one message format: a head (a start line and header fields), then a blank line and a body.
"""

import string
import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.batches import bind_once

RECORD_END = "\r\n\r\n"

# The Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def split_message(raw: Column) -> Column:
    """Split a message into a text `head`, with LF line endings and folded lines joined, and a binary `body`."""

    def build_struct(head: Column) -> Column:
        head_end = F.octet_length(head) + 1
        separator_length = F.when(
            F.substr(raw, head_end, F.lit(1)) == F.lit(b"\n"), 2
        ).otherwise(4)
        unfolded_head = F.regexp_replace(
            F.replace(F.make_valid_utf8(head), F.lit("\r")), r"\n[ \t]+", " "
        )
        return F.struct(
            unfolded_head.alias("head"),
            F.substr(raw, head_end + separator_length).alias("body"),
        )

    return bind_once(
        F.substring_index(
            F.substring_index(raw.cast("string"), "\r\n\r\n", 1), "\n\n", 1
        ),
        build_struct,
    )


def field(head: Column, name: str) -> Column:
    """Return the first value of a header field, matched case-insensitively, or null if it is missing or empty."""
    return F.trim(
        F.get(F.regexp_extract_all(head, F.lit(rf"(?i)\n{name}:[ \t]*+([^\n]+)")), 0)
    )


def parse_header_fields(head: Column) -> Column:
    """Parse all header fields into `[name, value]` arrays, preserving their original order and case."""
    lines = F.regexp_extract_all(head, F.lit(r"\n([^\n:]*+:[^\n]*)"))
    return F.transform(lines, lambda line: F.split(line, r":\s*", 2))


def format_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a message head, including the trailing blank line. Fields with null values are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))


def digest(data: Column) -> Column:
    """Compute the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return F.concat(F.lit("sha1:"), bind_once(F.sha1(data), _hex_to_base32))


def digest_matches(labelled_digest: Column, data: Column) -> Column:
    """Check `data` against a Base32 or hex labelled digest. Return null if it is missing or its algorithm is unknown."""
    algorithm = F.replace(
        F.lower(F.substring_index(labelled_digest, ":", 1)), F.lit("-")
    )
    expected = F.upper(F.btrim(F.substring_index(labelled_digest, ":", -1), F.lit("=")))
    actual = (
        F.when(algorithm == "sha1", F.sha1(data))
        .when(algorithm == "sha256", F.sha2(data, 256))
        .when(algorithm == "sha512", F.sha2(data, 512))
        .when(algorithm == "md5", F.md5(data))
    )
    return bind_once(
        actual,
        lambda hex_digest: (expected == F.upper(hex_digest))
        | (expected == _hex_to_base32(hex_digest)),
    )


def record_id(source: Column, warc_type: str) -> Column:
    """Derive a deterministic record id from `source` and the record type, as a name-based version 5 UUID."""
    name = F.concat(source, F.lit(f"#{warc_type}")).cast("binary")

    def format_urn(hex_digest: Column) -> Column:
        variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        groups = (
            hex_digest.substr(1, 8),
            hex_digest.substr(9, 4),
            hex_digest.substr(14, 3),
            variant,
            hex_digest.substr(18, 3),
        )
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *groups, hex_digest.substr(21, 12)
        )

    return bind_once(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name)), format_urn
    )


def _hex_to_base32(hexadecimal: Column) -> Column:
    """Convert hexadecimal to unpadded Base32. Each chunk of ten hex digits becomes eight Base32 digits."""
    chunks = F.regexp_extract_all(hexadecimal, F.lit("(.{1,10})"))
    digits = F.array_join(
        F.transform(
            chunks, lambda chunk: F.lpad(F.conv(F.rpad(chunk, 10, "0"), 16, 32), 8, "0")
        ),
        "",
    )
    return F.left(
        F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS),
        F.ceil(F.length(hexadecimal) * 4 / 5).cast("int"),
    )
