"""Elias-Fano coding: stores n sorted integers spanning a range u in about n * (2 + log2(u/n)) bits.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets bit
``high + i`` of a bitmap. Reading value i therefore means selecting the i-th set bit, which a rank
directory of 32-bit counts, one per bitmap block, reduces to a search within a single block.
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 256
# Header fields: first value, value count, block count, low bits per value.
_HEADER = "<qIIB"


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-empty, non-decreasing sequence of 64-bit integers with random access."""

    first: int
    count: int
    low_width: int
    ones_before: np.ndarray
    high_bits: np.ndarray
    low_bits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted, non-empty array of integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "the values must be sorted, and there must be at least one"
            )
        offsets = (values - values[0]).view(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)

        set_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        block_starts = np.arange(0, set_positions[-1] + 1, _BLOCK_BITS)
        bitmap = np.zeros(len(block_starts) * _BLOCK_BITS, bool)
        bitmap[set_positions] = True
        all_bits = _unpack_bits(offsets.astype("<u8").view(np.uint8).reshape(-1, 8))
        directory = np.searchsorted(set_positions, block_starts).astype("<u4")
        low_bits = _pack_bits(all_bits[:, :low_width])
        return cls(
            int(values[0]),
            len(values),
            low_width,
            directory,
            _pack_bits(bitmap),
            low_bits,
        )

    @classmethod
    def from_bytes(cls, encoded: bytes) -> "EliasFano":
        """Deserialize the output of ``to_bytes`` without copying the buffer."""
        first, count, num_blocks, low_width = struct.unpack_from(_HEADER, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        directory, high_bits, low_bits = np.split(
            body, [4 * num_blocks, (4 + _BLOCK_BITS // 8) * num_blocks]
        )
        return cls(first, count, low_width, directory.view("<u4"), high_bits, low_bits)

    def to_bytes(self) -> bytes:
        """Serialize the header, rank directory, bitmap and low bits, all little-endian."""
        header = struct.pack(
            _HEADER, self.first, self.count, len(self.ones_before), self.low_width
        )
        return b"".join([header, self.ones_before, self.high_bits, self.low_bits])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} values")
        block_ids = (
            np.searchsorted(self.ones_before, indices.astype("<u4"), side="right") - 1
        )
        block_bits = _unpack_bits(
            self.high_bits.reshape(-1, _BLOCK_BITS // 8)[block_ids]
        )
        rank_in_block = indices - self.ones_before[block_ids]
        pos_in_block = (
            block_bits.cumsum(axis=1, dtype=np.int16) > rank_in_block[:, None]
        ).argmax(axis=1)
        offsets = (block_ids * _BLOCK_BITS + pos_in_block - indices).astype(np.uint64)

        for bit in reversed(range(self.low_width)):
            bit_positions = indices * self.low_width + bit
            low_bit = (self.low_bits[bit_positions >> 3] >> (bit_positions & 7)) & 1
            offsets = (offsets << np.uint64(1)) | low_bit.astype(np.uint64)
        return offsets.view(np.int64) + np.int64(self.first)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bits(byte_rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(byte_rows, axis=1, bitorder="little")
