"""Encode texts as independent Zstandard frames, allowing a seek to any unit without decompressing the rest.

A unit is a run of ASCII letters or any other single character. Each frame ends on a character boundary and
stores the cumulative number of characters and units started by its end; a unit may continue into the next frame.
Any concatenation of frames is a valid Zstandard stream.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

FRAME_BYTES = 4096
COMPRESSION_LEVEL = 1

_FRAME_TYPE = pa.struct({"data": pa.binary(), "chars": pa.int64(), "units": pa.int64()})


def _is_char_start(utf8: np.ndarray | int) -> np.ndarray | bool:
    return utf8 & 0xC0 != 0x80


def _is_unit_start(utf8: np.ndarray) -> np.ndarray:
    is_letter = (utf8 | 0x20) - np.uint8(ord("a")) < 26
    is_start = _is_char_start(utf8)
    is_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return is_start


def _frames(
    text: bytes, frame_bytes: int, compressor: ZstdCompressor
) -> Iterator[tuple[bytes, int, int]]:
    utf8 = np.frombuffer(text, np.uint8)
    start = 0
    num_chars = 0
    num_units = 0
    while start < len(text):
        end = start + frame_bytes
        lookbehind = min(start, 1)
        while end < len(text) and not _is_char_start(text[end]):
            end += 1
        num_chars += np.count_nonzero(_is_char_start(utf8[start:end]))
        num_units += np.count_nonzero(
            _is_unit_start(utf8[start - lookbehind : end])[lookbehind:]
        )
        yield compressor.compress(text[start:end]), num_chars, num_units
        start = end


def encode_frames(text: Column, frame_bytes: int = FRAME_BYTES) -> Column:
    """Compress text into ``(data, chars, units)`` frames of about ``frame_bytes`` uncompressed bytes each.

    Null or empty text yields no frames.
    """
    if frame_bytes < 1:
        raise ValueError("a frame must hold at least one byte")

    @F.arrow_udf("array<struct<data: binary, chars: bigint, units: bigint>>")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = ZstdCompressor(COMPRESSION_LEVEL)
        frames = [
            list(_frames(text.as_py() or b"", frame_bytes, compressor))
            for text in texts
        ]
        return pa.array(frames, pa.list_(_FRAME_TYPE))

    return compress(text.cast("binary"))


class FramePosition(NamedTuple):
    """A position in a framed text: frame index, byte offset within the frame, and character offset in the text."""

    frame: int
    offset: int
    chars: int


class FramedText:
    """A seekable view of one text's frames within a task. Only frames containing a split point are decompressed."""

    def __init__(
        self,
        frames: list[dict],
        compressor: ZstdCompressor,
        decompressor: ZstdDecompressor,
    ):
        self._frames = frames
        self._compressor = compressor
        self._decompressor = decompressor
        self._opened = {}
        self.start = FramePosition(0, 0, 0)
        self.end = FramePosition(len(frames), 0, frames[-1]["chars"] if frames else 0)

    def _content(self, frame_index: int) -> bytes:
        if frame_index not in self._opened:
            self._opened[frame_index] = self._decompressor.decompress(
                self._frames[frame_index]["data"]
            )
        return self._opened[frame_index]

    def seek(self, num_units: int) -> FramePosition:
        """Return the position after the first ``num_units`` units."""
        frame_index = bisect_right(self._frames, num_units, key=itemgetter("units"))
        if frame_index == len(self._frames):
            return self.end
        utf8 = np.frombuffer(self._content(frame_index), np.uint8)
        totals = self._frames[frame_index]
        # Index from the end of the frame, since its first letter may continue a unit from the previous frame.
        offset = int(np.flatnonzero(_is_unit_start(utf8))[num_units - totals["units"]])
        return FramePosition(
            frame_index,
            offset,
            totals["chars"] - np.count_nonzero(_is_char_start(utf8[offset:])),
        )

    def between(self, start: FramePosition, end: FramePosition) -> Iterator[bytes]:
        """Yield the text from ``start`` up to ``end`` as compressed frames. Whole frames pass through unchanged."""
        for i in range(start.frame, end.frame + 1):
            start_byte = start.offset if i == start.frame else 0
            end_byte = end.offset if i == end.frame else None
            if (start_byte, end_byte) == (0, None):
                yield self._frames[i]["data"]
            elif start_byte != end_byte:
                yield self._compressor.compress(self._content(i)[start_byte:end_byte])


def decode_frames(frames: Column | str) -> Column:
    """Decompress an array of frames into a single string."""

    @F.arrow_udf("string")
    def decompress(frame_lists: pa.Array) -> pa.Array:
        decompressor = ZstdDecompressor()
        return pa.array(
            [
                b"".join(map(decompressor.decompress, row.as_py()))
                for row in frame_lists
            ],
            pa.string(),
        )

    return decompress(frames)


def frames_sha256(frames: Column | str) -> Column:
    """Return the SHA-256 hex digest of the decompressed text, streaming one frame at a time."""

    @F.arrow_udf("string")
    def digest(frame_lists: pa.Array) -> pa.Array:
        decompressor, digests = ZstdDecompressor(), []
        for row in frame_lists:
            hasher = hashlib.sha256()
            for frame in row.as_py():
                hasher.update(decompressor.decompress(frame))
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return digest(frames)
