"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Level 0 stores the lowest bits of every value, and each subsequent level stores the next bits of the values that
need more. A level's continuation bitmap marks those values, and the number of set bits before a value (its rank)
is its index in the next level. A directory stores the rank of every 512th bit, so reading one value takes
three small reads per level and decodes no other value.

Layout, little-endian: the number of levels (8 bytes); the width and length of each level (8 bytes each); then
each level's chunks, bitmap and rank directory (8 bytes per entry). The last level has only chunks.
"""

from collections.abc import Callable, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

CHUNK_WIDTHS = (8, 2, 2, 4)
BITS_PER_RANK = 512
UINT64_DTYPE = np.dtype("<u8")

RangeReader = Callable[[int, int], bytes]


def encode_codes(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode uint32 values. `widths` gives the bits per level (1, 2, 4 or 8); the last width repeats as needed."""
    if not widths or any(width not in (1, 2, 4, 8) for width in widths):
        raise ValueError(f"Chunks must be 1, 2, 4 or 8 bits wide, not {widths}")
    remaining, shapes, sections = values.astype(np.uint32, copy=False), [], []
    for width in chain(widths, repeat(widths[-1])):
        shapes += [width, len(remaining)]
        sections.append(
            _pack_chunks(remaining.astype(np.uint8) & (2**width - 1), width)
        )
        remaining = remaining >> width
        has_more = remaining > 0
        if not has_more.any():
            break
        bitmap = np.packbits(has_more, bitorder="little")
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), BITS_PER_RANK // 8),
            dtype=UINT64_DTYPE,
        )
        sections += [bitmap, popcounts.cumsum() - popcounts]
        remaining = remaining.compress(has_more)
    return b"".join(
        part.tobytes()
        for part in [np.array([len(shapes) // 2, *shapes], UINT64_DTYPE), *sections]
    )


class _Level(NamedTuple):
    width: int
    length: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DirectCodes:
    """Random-access decoder backed by a `read(offset, size)` function, such as range reads of a remote file."""

    def __init__(self, read: RangeReader):
        self._read = read
        num_levels = int.from_bytes(read(0, 8), "little")
        self._levels, offset = [], 8 + 16 * num_levels
        for width, length in (
            np.frombuffer(read(8, 16 * num_levels), UINT64_DTYPE)
            .reshape(-1, 2)
            .tolist()
        ):
            bitmap_offset = offset + _ceil_div(length * width, 8)
            directory_offset = bitmap_offset + _ceil_div(length, 8)
            self._levels.append(
                _Level(width, length, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 8 * _ceil_div(length, BITS_PER_RANK)

    def __len__(self) -> int:
        return self._levels[0].length

    def numbers(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range `[start, stop)`."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start} to {stop} is not within {len(self)} numbers")
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level.chunks_at, level.width, start, stop).astype(
            np.uint32
        )
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._chunks(level.bitmap_at, 1, start, stop).view(bool)
            )
            if len(continued):
                next_start = self._rank(level, start)
                values[continued] |= (
                    self._from_level(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return values

    def _rank(self, level: _Level, position: int) -> int:
        entry = position // BITS_PER_RANK
        base_rank = int.from_bytes(
            self._read(level.directory_at + 8 * entry, 8), "little"
        )
        return base_rank + int(
            self._chunks(level.bitmap_at, 1, entry * BITS_PER_RANK, position).sum()
        )

    def _chunks(self, offset: int, width: int, start: int, stop: int) -> np.ndarray:
        per_byte = 8 // width
        first_byte = start // per_byte
        data = np.frombuffer(
            self._read(offset + first_byte, _ceil_div(stop, per_byte) - first_byte),
            np.uint8,
        )
        chunks = np.stack(
            [data >> shift & (2**width - 1) for shift in range(0, 8, width)], axis=1
        )
        return chunks.ravel()[
            start - first_byte * per_byte : stop - first_byte * per_byte
        ]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    data = np.zeros(_ceil_div(len(chunks), per_byte), np.uint8)
    for slot in range(per_byte):
        column = chunks[slot::per_byte]
        data[: len(column)] |= column << slot * width
    return data


def _ceil_div(dividend: int, divisor: int) -> int:
    """Return `dividend / divisor` rounded up."""
    return -(-dividend // divisor)
