"""Find and decode the gzip members of a WARC file, starting from any byte offset."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# The gzip magic number followed by the compression method byte, which is always deflate.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Maximum size in bytes of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK = 65_535
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 << 10


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def split_http(self) -> tuple[str | None, bytes]:
        """Split the content block into its HTTP header (None if absent) and payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode(errors="replace"), payload


class Member(NamedTuple):
    """A gzip member's start and end offsets, and the records it contains (usually one)."""

    start: int
    end: int
    records: list[Record]


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member."""
    return zlib.compress(record, level, _GZIP_FORMAT)


def read_members_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Member]:
    """Yield the members that start in `[start, end)`, including any that extend past `end`.

    Each range also validates the boundary after its last member, where the next range will resume.
    Any corruption therefore raises a ValueError in some range, and no record is silently skipped.
    """
    offset = 0
    if start:
        candidates = _find_magic_offsets(file, start, end)
        offset = next(
            (
                pos
                for pos in candidates
                if _find_corrupt_offset(file, file_size, pos) is None
            ),
            file_size,
        )
    while offset < end and (member := _read_member(file, offset)):
        yield member
        offset = member.end
    if (corrupt_offset := _find_corrupt_offset(file, file_size, offset)) is not None:
        raise ValueError(
            f"no intact compressed WARC record starts at byte {corrupt_offset}"
        )


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(_GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index


def _find_corrupt_offset(file: BinaryIO, file_size: int, start: int) -> int | None:
    """Return the offset of the first invalid member within one stored block of `start`, or None.

    A nested archive can appear verbatim in a stored deflate block, where its members look valid.
    The lookahead rejects these false positives, since a run of nested members can neither exceed
    one stored block nor reach the end of the file.
    """
    offset = start
    while offset < file_size and offset - start <= _MAX_STORED_BLOCK:
        if not (member := _read_member(file, offset)):
            return offset
        offset = member.end
    return None


def _read_member(file: BinaryIO, start: int) -> Member | None:
    """Read the member at `start`, or return None if decompression, checksum or parsing fails."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    try:
        while not decompressor.eof:
            chunk = file.read(_READ_BYTES)
            content += decompressor.decompress(chunk)
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        records = list(_parse_records(bytes(content)))
    except (zlib.error, ValueError):
        return None
    return Member(start, file.tell() - len(decompressor.unused_data), records)


def _parse_records(content: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(content):
        block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        header = content[offset:block_start].decode(errors="replace")
        _, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        fields = (line.partition(":") for line in lines if line)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block_end = block_start + int(headers.get("content-length", ""))
        has_valid_header = (
            content.startswith(_VERSION, offset) and block_end >= block_start
        )
        if not has_valid_header or not content.startswith(_BLANK_LINE, block_end):
            raise ValueError("malformed record")
        yield Record(headers, content[block_start:block_end])
        offset = block_end + len(_BLANK_LINE)
