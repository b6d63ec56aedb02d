"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level ``l`` stores the ``l``-th chunk of every value
that has one, plus a continuation bitmap marking the values with more chunks. The number of set bits before a
position, its *rank*, is the value's index on the next level. A directory of regularly sampled ranks makes this lookup
constant time. See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).

A segment consists of little-endian 64-bit words::

    magic, number of levels, then per level: chunk width in bits, number of chunks
    per level: the chunks, packed 64 // width per word
               except on the last level: the bitmap, then the rank at the start of each 512-bit block
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_WORDS_PER_RANK_BLOCK = 8
_CONTINUATION_BITS = 1 + 1 / _WORDS_PER_RANK_BLOCK


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming over bit positions."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    best_by_bit: dict[int, tuple[float, list[int]]] = {n_bits: (0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_bit[low] = min(
            (
                n_chunks
                * (64 / (64 // (high - low)) + _CONTINUATION_BITS * (high < n_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def encode_segment(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode unsigned 32-bit values as a DAC segment."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")
    header, body = [_MAGIC, len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack_chunks(values & (1 << width) - 1, width))
        if level < len(widths):
            has_more = values >= 1 << width
            bitmap = _pad_to_rows(
                np.packbits(has_more, bitorder="little"), 8 * _WORDS_PER_RANK_BLOCK
            ).view(_WORD_DTYPE)
            popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=_WORD_DTYPE)
            body += [bitmap.ravel(), np.cumsum(popcounts) - popcounts]
            values = np.compress(has_more, values) >> width
    return np.concatenate([np.array(header, _WORD_DTYPE), *body]).tobytes()


class _LevelLayout(NamedTuple):
    """A level's chunk width and the word offsets of its chunks, bitmap and rank directory."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class SegmentReader:
    """Random-access segment reader that fetches only the words it needs via ``read_at(byte_count, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at, self._offset = read_at, offset
        magic, n_levels = self._words(0, 2).tolist()
        if magic != _MAGIC:
            raise ValueError(f"No token segment begins at byte {offset}")
        cursor = 2 + 2 * n_levels
        level_headers = self._words(2, cursor).reshape(-1, 2).tolist()
        self._length = level_headers[0][1]
        self._levels = []
        for width, count in level_headers:
            bitmap_start = cursor + count // (64 // width) + 1
            n_ranks = (count + 7) // 8 // (8 * _WORDS_PER_RANK_BLOCK) + 1
            self._levels.append(
                _LevelLayout(
                    width,
                    cursor,
                    bitmap_start,
                    bitmap_start + n_ranks * _WORDS_PER_RANK_BLOCK,
                )
            )
            cursor = self._levels[-1].ranks + n_ranks

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` consecutive values beginning at ``start``."""
        if not 0 <= start <= start + count <= self._length:
            raise IndexError(
                f"Cannot read {count} values from position {start} of {self._length}"
            )
        return self._read_level(0, start, count) if count else np.empty(0, np.uint32)

    def _read_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        words, skip = self._covering(level.chunks, 64 // level.width, start, count)
        chunks = (
            (words[:, None] >> _get_bit_shifts(level.width)).astype(np.uint32).ravel()
        )
        values = chunks[skip : skip + count] & (1 << level.width) - 1
        if depth + 1 < len(self._levels):
            words, skip = self._covering(level.bitmap, 64, start, count)
            bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            continued_idx = np.flatnonzero(bits[skip : skip + count])
            if len(continued_idx):
                high_bits = self._read_level(
                    depth + 1, self._rank(level, start), len(continued_idx)
                )
                values[continued_idx] |= high_bits << level.width
        return values

    def _rank(self, level: _LevelLayout, position: int) -> int:
        block, n_bits = divmod(position, 64 * _WORDS_PER_RANK_BLOCK)
        start = level.bitmap + block * _WORDS_PER_RANK_BLOCK
        prefix = (
            int.from_bytes(
                self._words(start, start + _WORDS_PER_RANK_BLOCK).tobytes(), "little"
            )
            & (1 << n_bits) - 1
        )
        return (
            int(self._words(level.ranks + block, level.ranks + block + 1)[0])
            + prefix.bit_count()
        )

    def _covering(
        self, base: int, per_word: int, start: int, count: int
    ) -> tuple[np.ndarray, int]:
        """Return the words spanning a range of items, and the number of items to skip in the first word."""
        return (
            self._words(
                base + start // per_word, base + (start + count - 1) // per_word + 1
            ),
            start % per_word,
        )

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._read_at(8 * (stop - start), self._offset + 8 * start), _WORD_DTYPE
        )


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    return _pad_to_rows(chunks, 64 // width).astype(_WORD_DTYPE) @ (
        np.uint64(1) << _get_bit_shifts(width)
    )


def _get_bit_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=_WORD_DTYPE) * np.uint64(width)


def _pad_to_rows(items: np.ndarray, per_row: int) -> np.ndarray:
    """Zero-pad the items and reshape them into ``len(items) // per_row + 1`` rows."""
    return np.pad(items, (0, per_row - len(items) % per_row)).reshape(-1, per_row)
