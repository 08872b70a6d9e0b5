"""Wavelet matrix over a single shard of token ids.

Plane 0 holds the most significant bit of every id. Each subsequent plane holds the next bit, after a stable sort of the
ids by the previous bit. Rank and select map a position to the next or previous plane, so accessing, counting and locating
ids take one step per plane. The sorts group equal ids into runs, which makes the planes compress well.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK

_WORD, _COUNT = np.dtype("<u8"), np.dtype("<u4")
# Reorder planes in chunks of this many positions to keep the working set in the CPU cache.
_STRIDE = 1 << 16


class BitPlane:
    """Rank/select bit vector in 512-bit blocks, with cumulative popcounts before each block and after the last."""

    def __init__(self, bits: bytes, ranks: bytes, length: int):
        self.bits = bits
        self.ranks = ranks
        self._length = length
        self._blocks = np.frombuffer(bits, _WORD).reshape(-1, WORDS_PER_BLOCK)
        self._ones_before = np.frombuffer(ranks, _COUNT).astype(np.int64)
        self.zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, flags: np.ndarray) -> BitPlane:
        """Build a plane from booleans, padded by at least one bit so that the end offset is a valid position."""
        packed = np.zeros((len(flags) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(flags) + 7) // 8] = np.packbits(flags, bitorder="little")
        popcounts = (
            np.bitwise_count(packed.view(_WORD))
            .reshape(-1, WORDS_PER_BLOCK)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(
            packed.tobytes(),
            np.append(0, popcounts.cumsum()).astype(_COUNT).tobytes(),
            len(flags),
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            np.frombuffer(self.bits, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            offset[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        low_bits = np.where(
            prefix_lengths > 0, self._blocks[block] << (64 - prefix_lengths) % 64, 0
        )
        return self._ones_before[block] + np.bitwise_count(low_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        rows = np.arange(len(ranks))
        words = self._blocks[block] if bit else ~self._blocks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block])[:, None] - (
            popcounts.cumsum(axis=1) - popcounts
        )
        word = (remaining >= 0).sum(axis=1) - 1
        bits = np.unpackbits(
            words[rows, word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        offset = (
            bits.cumsum(axis=1, dtype=np.uint8) <= remaining[rows, word, None]
        ).sum(axis=1)
        return BLOCK_BITS * block + 64 * word + offset

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the whole plane's ``down`` mapping as (source chunk, positions in the chunk, destination slice)."""
        flags = np.unpackbits(
            np.frombuffer(self.bits, np.uint8), count=self._length, bitorder="little"
        ).view(bool)
        write_offsets = [0, self.zeros]
        for start in range(0, self._length, _STRIDE):
            chunk = slice(start, start + _STRIDE)
            for bit, positions in enumerate(
                (np.flatnonzero(~flags[chunk]), np.flatnonzero(flags[chunk]))
            ):
                yield chunk, positions, slice(
                    write_offsets[bit], write_offsets[bit] + len(positions)
                )
                write_offsets[bit] += len(positions)


class WaveletMatrix:
    """A sequence of ids stored as bit planes, most significant bit first."""

    def __init__(self, planes: Sequence[BitPlane], length: int):
        self.planes, self._length = planes, length

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            planes.append(BitPlane.of(ids & (1 << shift) != 0))
            reordered = np.empty_like(ids)
            for chunk, positions, destination in planes[-1].moves():
                reordered[destination] = ids[chunk].take(positions)
            ids = reordered
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Return all ids in their original order."""
        ids = np.zeros(self._length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            restored = np.empty_like(ids)
            for chunk, positions, destination in plane.moves():
                restored[chunk][positions] = ids[destination]
            ids = restored
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = 2 * ids + bits
            positions = plane.down(bits, positions)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token: int) -> Iterator[np.ndarray]:
        """Yield the positions of ``token`` in ascending order, in batches of bounded size."""
        run_start, run_end = self._descend(token, np.array([0, self._length]))
        for start in range(run_start, run_end, _STRIDE):
            positions = np.arange(start, min(start + _STRIDE, run_end))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = token >> shift & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        if not 0 <= token < 2 ** len(self.planes):
            return np.zeros_like(positions)
        for level, plane in enumerate(self.planes, 1):
            positions = plane.down(token >> (len(self.planes) - level) & 1, positions)
        return positions
