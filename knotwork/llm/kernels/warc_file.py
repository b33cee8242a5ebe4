"""Read records from a WARC file (ISO 28500), starting at any offset.

A record consists of a version line, header fields, a blank line, a block of ``Content-Length``
bytes and two CRLFs. In a ``.gz`` file, each record is a separate gzip member.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

RECORD_END = "\r\n\r\n"

_RECORD_END = RECORD_END.encode()
_MAGIC = b"WARC/"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_LENGTH = re.compile("[0-9]{1,18}")

_UNCOMPRESSED_START = re.compile(_MAGIC + b"(?<=" + _RECORD_END + _MAGIC + b")")
_GZIP_START = re.compile(b"\x1f\x8b\x08")

_CHUNK_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record: its byte offset, header fields (with lowercase names) and content block."""

    offset: int
    fields: dict[str, str]
    block: bytes


class WarcFile:
    """A WARC file reader, for use as a context manager."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        source = fs.open_input_file(path)
        self._size = source.size()
        self._stream = io.BufferedReader(source, 2**18)
        self._is_zipped = path.endswith(".gz")

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record that starts in a byte range.

        Payloads can contain arbitrary bytes, including entire records. False positives can only be
        ruled out by following the chain of offsets from the start of the file.
        """
        scan_start = max(0, start - len(_RECORD_END))
        self._stream.seek(scan_start)
        data = self._stream.read(min(end + len(_MAGIC), self._size) - scan_start)
        matches = (_GZIP_START if self._is_zipped else _UNCOMPRESSED_START).finditer(
            data
        )
        for offset in sorted({0, *(scan_start + match.start() for match in matches)}):
            if start <= offset < end and (next_offset := self._successor(offset)):
                yield offset, next_offset

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records that start in ``[start, end)``, where ``start`` is a record boundary.

        Stops early at the first malformed or truncated record.
        """
        self._stream.seek(start)
        while (offset := self._stream.tell()) < min(end, self._size):
            try:
                source = (
                    io.BytesIO(b"".join(self._inflated()))
                    if self._is_zipped
                    else self._stream
                )
            except zlib.error:
                return
            fields = _read_header_fields(source)
            if fields is None or (
                source is self._stream and not self._end_after(fields)
            ):
                return
            block = source.read(int(fields["content-length"]))
            if source.read(len(_RECORD_END)) != _RECORD_END:
                return
            yield Record(offset, fields, block)

    def _successor(self, offset: int) -> int | None:
        self._stream.seek(offset)
        if not self._is_zipped:
            fields = _read_header_fields(self._stream)
            if end := fields and self._end_after(fields):
                self._stream.seek(end - len(_RECORD_END))
            return (
                end
                if end and self._stream.read(len(_RECORD_END)) == _RECORD_END
                else None
            )
        prefix = b""
        try:
            for chunk in self._inflated():
                prefix += chunk[: len(_MAGIC) - len(prefix)]
                if not _MAGIC.startswith(prefix):
                    break
        except zlib.error:
            return None
        return self._stream.tell() if prefix == _MAGIC else None

    def _end_after(self, fields: dict[str, str]) -> int | None:
        """Return the end offset of the record whose header was just read, or None if past EOF."""
        end = self._stream.tell() + int(fields["content-length"]) + len(_RECORD_END)
        return end if end <= self._size else None

    def _inflated(self) -> Iterator[bytes]:
        """Yield decompressed chunks of the current gzip member, leaving the stream at its end."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            chunk = self._stream.read(_CHUNK_BYTES)
            if not chunk:
                raise zlib.error("The file ends inside a gzip member.")
            yield decompressor.decompress(chunk)
        self._stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)

    def __enter__(self) -> WarcFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()


def _read_header_fields(source: BinaryIO) -> dict[str, str] | None:
    """Parse the next record header. Return None if it is malformed or has no valid length."""
    if not _VERSION_LINE.fullmatch(source.readline(16)):
        return None
    fields: dict[str, str] = {}
    name = None
    while (line := source.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return fields if _LENGTH.fullmatch(fields.get("content-length", "")) else None
