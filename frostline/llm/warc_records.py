"""Serialization and parsing of WARC records (ISO 28500), plain or gzipped per record, and archive I/O on executors."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

_RECORD_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 1 << 13


def resolve_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_archive(qualified_path: str) -> BinaryIO:
    """Open an archive as a buffered, seekable stream."""
    fs, path = resolve_file_system(qualified_path)
    return io.BufferedReader(fs.open_input_file(path), 1 << 20)


def serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    return "\r\n".join([first_line, *escaped_lines, "", ""]).encode()


def serialize_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete WARC record, optionally as a gzip member."""
    record = (
        serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + RECORD_END
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. Names are lowercased, and duplicate names keep the last value."""
    stream.readline()
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def _parse_content_length(fields: dict[str, str]) -> int | None:
    return (
        int(length)
        if re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", ""))
        else None
    )


def _next_plain_record_offset(archive: BinaryIO, file_size: int) -> int | None:
    length = _parse_content_length(read_header_fields(archive))
    if length is None or archive.tell() + length > file_size:
        return None
    archive.seek(length, io.SEEK_CUR)
    return archive.tell() if archive.read(len(RECORD_END)) == RECORD_END else None


def _next_gzip_member_offset(archive: BinaryIO) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        while not decompressor.eof and (chunk := archive.read(_READ_CHUNK_BYTES)):
            decompressor.decompress(chunk)
    except zlib.error:
        return None
    return archive.tell() - len(decompressor.unused_data) if decompressor.eof else None


def iter_candidate_links(
    archive: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and exclusive end offset of each candidate record that begins in a byte range."""
    archive.seek(0)
    is_compressed = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    delimiter, magic = (
        (b"", _GZIP_MAGIC) if is_compressed else (RECORD_END, _RECORD_MAGIC)
    )
    archive.seek(max(start - len(delimiter), 0))
    buffer = delimiter[start:] + archive.read(end + len(magic) - 1 - archive.tell())
    for match in re.finditer(re.escape(delimiter + magic), buffer):
        archive.seek(offset := start + match.start())
        if successor := (
            _next_gzip_member_offset(archive)
            if is_compressed
            else _next_plain_record_offset(archive, file_size)
        ):
            yield offset, successor


def read_records(
    archive: BinaryIO, offset: int, successor: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the fields and block of each record between two verified offsets. A gzip member may hold several."""
    archive.seek(offset)
    raw_bytes = archive.read(successor - offset)
    stream = io.BytesIO(
        zlib.decompress(raw_bytes, _GZIP_WBITS)
        if raw_bytes.startswith(_GZIP_MAGIC)
        else raw_bytes
    )
    while fields := read_header_fields(stream):
        block = stream.read(length := _parse_content_length(fields))
        if len(block) != length or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"the gzip member at byte {offset} holds no whole WARC record"
            )
        yield fields, block
