"""Wavelet matrix: stores an integer sequence as bit planes and supports access, rank and select queries.

Based on Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). The first plane holds each value's most
significant bit. Each later plane holds the next bit, with values stably partitioned by the previous bit, zeros first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from stubmill.llm.batches import lengths_to_offsets

BLOCK_BITS = 512

_WORDS_PER_BLOCK = BLOCK_BITS // 64
_CHUNK_SIZE = 1 << 16
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks and including the one-past-the-end position."""
    return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8


class BitPlane:
    """A bit vector, packed least significant bit first, with a rank index of the set bits before each block."""

    def __init__(self, packed: np.ndarray, length: int):
        self._packed, self._length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, _WORDS_PER_BLOCK)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (self._packed[positions >> 3] >> (positions & 7)) & 1

    def moves(self) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield (chunk start, indices in the chunk, slice in the next plane) for each chunk's zeros, then its ones."""
        offsets = [0, self.zeros]
        for start in range(0, self._length, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, self._length - start)
            bits = np.unpackbits(
                self._packed[start // 8 :], count=count, bitorder="little"
            ).view(bool)
            for bit, indices in enumerate(
                (np.flatnonzero(~bits), np.flatnonzero(bits))
            ):
                yield start, indices, slice(offsets[bit], offsets[bit] + len(indices))
                offsets[bit] += len(indices)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64)
        ]
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = block_ranks.searchsorted(ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block]
        skipped = counts.cumsum(axis=1) <= remaining[:, None]
        word_index = skipped.sum(axis=1)
        word = words[np.arange(len(ranks)), word_index]
        remaining = remaining - (counts * skipped).sum(axis=1)
        bit_offset = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BITS[bit_offset + step]) <= remaining
            )
        return block * BLOCK_BITS + word_index * 64 + bit_offset

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, given their bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``length`` values below ``2 ** len(packed)``. Each row of ``packed`` is one bit plane."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        levels = max(int(values.max(initial=0)).bit_length(), 1)
        packed = np.zeros((levels, plane_bytes(len(values))), np.uint8)
        values = values.astype(np.min_scalar_type((1 << levels) - 1))
        buffer = np.empty_like(values)
        for row, shift in zip(packed, reversed(range(levels))):
            row[: (len(values) + 7) // 8] = np.packbits(
                (values & (1 << shift)) != 0, bitorder="little"
            )
            for start, indices, target in BitPlane(row, len(values)).moves():
                values[start:].take(indices, out=buffer[target], mode="clip")
            values, buffer = buffer, values
        return cls(packed, len(values))

    @cached_property
    def _planes(self) -> list[tuple[int, BitPlane]]:
        """The (bit shift, plane) pairs, most significant bit first."""
        return [
            (len(self.packed) - 1 - level, BitPlane(row, self.length))
            for level, row in enumerate(self.packed)
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each costs one rank query per plane."""
        values = np.zeros(len(positions), np.int64)
        for shift, plane in self._planes:
            bits = plane.bits(positions)
            values |= bits << shift
            positions = plane.follow(bits, positions)
        return values

    def _run(self, value: int, start: int, stop: int) -> range:
        """Map the occurrences of ``value`` in ``[start, stop)`` to their contiguous range after the last plane."""
        if not 0 <= value < 1 << len(self.packed):
            return range(0)
        bounds = np.clip([start, stop], 0, self.length)
        for shift, plane in self._planes:
            bounds = plane.follow(value >> shift & 1, bounds)
        return range(*bounds)

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, stop)``."""
        return len(self._run(value, start, self.length if stop is None else stop))

    def locate(self, value: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``value`` in ascending order, in chunks. Each costs one select query per plane."""
        run = self._run(value, 0, self.length)
        for start in run[::_CHUNK_SIZE]:
            positions = np.arange(start, min(start + _CHUNK_SIZE, run.stop))
            for shift, plane in reversed(self._planes):
                bit = value >> shift & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def decode(self) -> np.ndarray:
        """Decode all values by inverting each plane's permutation, from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.packed)) - 1))
        buffer = np.empty_like(values)
        for shift, plane in reversed(self._planes):
            values, buffer = buffer, values
            buffer[plane.zeros :] |= 1 << shift
            for start, indices, source in plane.moves():
                values[start:][indices] = buffer[source]
        return values
