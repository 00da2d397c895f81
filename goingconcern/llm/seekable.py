"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores frame sizes and checksums in a skippable frame, so any ``zstd`` tool can
decompress the whole file.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from goingconcern.llm.arrays import segment_offsets, find_runs, slices_by_size

# Magic numbers and the checksum flag of the Zstandard frame and seekable formats.
_USER_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_READ_BYTES = 4 << 20


class CorruptFile(ValueError):
    """Raised when a file's contents do not match its metadata or checksums."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes compressed frames to a stream, followed by their seek table."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        self._write(self._compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` in a frame that plain decompression skips, then the seek table."""
        compressed = self._compress(metadata)
        self._write(
            _SKIPPABLE_HEADER.pack(_USER_FRAME_MAGIC, len(compressed)) + compressed, b""
        )
        footer = _FOOTER.pack(
            len(self._table) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        header = _SKIPPABLE_HEADER.pack(
            _SEEK_TABLE_MAGIC, len(self._table) + len(footer)
        )
        self._stream.write(header + self._table + footer)

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Random-access reader that fetches only the requested frames of a file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or not 0 < num_frames * _ENTRY.size < table_end:
            raise CorruptFile("The file does not end with a seek table")
        table = file.read_at(
            num_frames * _ENTRY.size, table_end - num_frames * _ENTRY.size
        )
        self._sizes, _, self._checksums = (
            np.frombuffer(table, "<u4").reshape(num_frames, 3).T
        )
        self._bounds = segment_offsets(self._sizes).tolist()

    def note(self) -> bytes:
        """Return the metadata written by ``FrameWriter.finish``."""
        start = self._bounds[-2] + _SKIPPABLE_HEADER.size
        return self._decompress(self._file.read_at(self._bounds[-1] - start, start))

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the checksum-verified contents of the given frames, coalescing adjacent reads."""
        for start, length in zip(
            *find_runs(indices - np.arange(len(indices))), strict=True
        ):
            contiguous = indices[start : start + length]
            for chunk in slices_by_size(self._sizes[contiguous], _READ_BYTES):
                yield from self._read(contiguous[chunk].tolist())

    def _read(self, indices: list[int]) -> Iterator[bytes]:
        bounds = self._bounds
        base = self._bounds[indices[0]]
        data = self._file.read_at(bounds[indices[-1] + 1] - base, base)
        for index in indices:
            content = self._decompress(
                data[bounds[index] - base : bounds[index + 1] - base]
            )
            if _checksum(content) != self._checksums[index]:
                raise CorruptFile(f"Frame {index} does not match its checksum")
            yield content

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"A frame is damaged: {error}") from error
