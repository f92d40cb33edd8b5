"""Gzip decompression inside Spark tasks, the only step with no built-in SQL function."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa

_INPUT_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 18
_BATCH_CHARACTERS = 1 << 24
_HELD_CHARACTERS = 1 << 26
_GZIP_FRAMING = zlib.MAX_WBITS | 16

BLOCK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("archive_year", pa.int32()),
        ("first_line_no", pa.int64()),
        ("text", pa.string()),
    ]
)


def inflate(body: bytes) -> Iterator[bytes]:
    """Decompress one or more gzip members, yielding chunks of bounded size.

    Raises ``zlib.error`` unless the body consists solely of complete members.
    """
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    for offset in range(0, len(body), _INPUT_BYTES):
        pending = body[offset : offset + _INPUT_BYTES]
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_FRAMING)
            yield decompressor.decompress(pending, _BLOCK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the last gzip member is incomplete")


def count_lines(body: bytes | None) -> int | None:
    """Return the number of lines in a gzip body, or None if it is corrupt."""
    newline_count, has_partial_line = 0, False
    try:
        for chunk in filter(None, inflate(body or b"")):
            newline_count += chunk.count(b"\n")
            has_partial_line = not chunk.endswith(b"\n")
    except zlib.error:
        return None
    return newline_count + has_partial_line


def iter_text_blocks(body: bytes) -> Iterator[tuple[int, str]]:
    """Yield ``(first_line_no, text)`` blocks of complete lines from a valid gzip body."""
    line_no, buffer = 1, bytearray()
    for chunk in inflate(body):
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            block = (buffer + lines + newline).replace(b"\r\n", b"\n")
            yield line_no, block[:-1].decode("utf-8", "replace")
            line_no += block.count(b"\n")
            buffer.clear()
        buffer += remainder
    if buffer:
        yield line_no, buffer.decode("utf-8", "replace")


def read_validated_blocks(body: bytes | None) -> Iterable[tuple[int, str | None]]:
    """Validate a gzip body and return its blocks from ``iter_text_blocks``.

    Empty content produces one block with null text, and a corrupt body produces no blocks.
    Blocks are buffered until the whole body is read. Only content that exceeds the buffer limit is
    decompressed a second time, to validate the remainder before any block is emitted.
    """
    blocks = iter_text_blocks(body or b"")
    buffered_blocks = []
    char_count = 0
    try:
        for block in blocks:
            buffered_blocks.append(block)
            char_count += len(block[1])
            if char_count > _HELD_CHARACTERS:
                return chain(buffered_blocks, blocks) if count_lines(body) else ()
    except zlib.error:
        return ()
    return buffered_blocks or [(1, None)]


def line_counts(bodies: pa.Array) -> pa.Array:
    """Apply ``count_lines`` to each value of an Arrow column."""
    return pa.array([count_lines(body.as_py()) for body in bodies], pa.int64())


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress ``(file_name, archive_year, body)`` batches into batches of text blocks."""
    blocks, char_count = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            file_name, year, body = (scalar.as_py() for scalar in row)
            for line_no, text in read_validated_blocks(body):
                blocks.append((file_name, year, line_no, text))
                char_count += len(file_name) + len(text or "")
                if char_count >= _BATCH_CHARACTERS:
                    yield pa.record_batch(list(zip(*blocks)), schema=BLOCK_SCHEMA)
                    blocks, char_count = [], 0
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=BLOCK_SCHEMA)
