"""Serialize, parse and locate WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

from shelfrank.llm.storage import BufferedRangeReader, open_file

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 31
_PLAIN_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/\d\.\d+\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_BYTES = 8 << 10


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW)
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its header fields (keyed by lowercase name) and payload (without HTTP headers)."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WINDOW)
    header, _, body = data.partition(_BLANK_LINE)
    header_lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    content_length = int(fields["content-length"])
    if body[content_length:] != _BLANK_LINE:
        raise ValueError(
            "a record does not end where it says; a gzip member must hold exactly one record"
        )
    block = body[:content_length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, (
        re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    )


def candidate_records(path: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, next_offset)`` for each candidate record that starts in the byte range ``[start, end)``.

    Anything that looks like a complete record is a candidate, including false positives inside a payload.
    """
    magic, find_end = (
        (_GZIP_MAGIC, _end_of_member)
        if path.endswith(".gz")
        else (_PLAIN_MAGIC, _end_of_record)
    )
    with open_file(path) as file:
        source = BufferedRangeReader(file, start, end + _READ_BYTES)
        for match in re.finditer(
            re.escape(magic), source.read(start, end - start + len(magic) - 1)
        ):
            if next_offset := find_end(source, start + match.start()):
                yield start + match.start(), next_offset


def _end_of_record(source: BufferedRangeReader, offset: int) -> int | None:
    read_size = _READ_BYTES
    while header_match := _HEADER_LINES.match(data := source.read(offset, read_size)):
        if data.startswith(b"\r\n", header_match.end()) and (
            length_match := _CONTENT_LENGTH.search(header_match[0])
        ):
            block_end = offset + header_match.end() + 2 + int(length_match[1])
            return (
                block_end + len(_BLANK_LINE)
                if source.read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
                else None
            )
        if len(data) < read_size or b"\n" in data[header_match.end() :]:
            break
        read_size *= 4
    return None


def _end_of_member(source: BufferedRangeReader, offset: int) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    prefix = b""
    try:
        while (
            not decompressor.eof
            and _PLAIN_MAGIC.startswith(prefix)
            and (data := source.read(offset, _READ_BYTES))
        ):
            prefix = (prefix + decompressor.decompress(data)[: len(_PLAIN_MAGIC)])[
                : len(_PLAIN_MAGIC)
            ]
            offset += len(data)
    except zlib.error:
        return None
    return (
        offset - len(decompressor.unused_data)
        if decompressor.eof and prefix == _PLAIN_MAGIC
        else None
    )
