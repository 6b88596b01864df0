"""Elias-Fano coding of non-decreasing whole numbers.

A number is split: its low bits are stored as they are, its high bits as the
position of a one in a bit vector.  That takes about two bits plus the low
bits per number, close to the least possible, and far below a table of 64-bit
numbers.  The positions of every 256th one are kept as well, so ``select``
finds a single number without decoding those before it.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qQBxxxxxxxQ")  # least value, count, low bits, bytes of the bit vector
_SAMPLE = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing 64-bit integers, of which there may be none."""
    count = len(values)
    least = int(values[0]) if count else 0
    rest = (values.astype(np.int64) - least).astype(np.uint64)
    span = int(rest[-1]) if count else 0
    low = max(0, (span // count).bit_length() - 1) if count else 0
    kept = (rest & np.uint64((1 << low) - 1)) if low else rest[:0]
    low_bits = ((kept[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    ones = (rest >> np.uint64(low)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    high[ones] = 1
    vector = np.packbits(high, bitorder="little")
    samples = ones[::_SAMPLE].astype("<u4" if len(high) < 2**32 else "<u8")
    head = _HEAD.pack(least, count, low, len(vector))
    return b"".join([head, np.packbits(low_bits.ravel(), bitorder="little").tobytes(), vector.tobytes(), samples.tobytes()])


class EliasFano:
    """A reader of encoded numbers; ``data`` may be a memory map."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.least, self.count, self.low, size = _HEAD.unpack_from(data)
        raw = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        start = (self.count * self.low + 7) // 8
        self._lows, self._high = raw[:start], raw[start : start + size]
        self._samples = raw[start + size :].view("<u4" if size < 2**29 else "<u8")

    def __len__(self) -> int:
        return self.count

    def decode(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.count)
        values = ones << self.low
        if self.low:
            bits = np.unpackbits(self._lows, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
            values = values + bits @ (1 << np.arange(self.low))
        return values + self.least

    def select(self, index: int) -> int:
        """Number ``index``, found from the nearest kept position before it."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        position, left = int(self._samples[index // _SAMPLE]), index % _SAMPLE
        byte = position // 8
        bits = np.unpackbits(self._high[byte : byte + 64], bitorder="little")
        bits[: position % 8] = 0
        while (found := int(bits.sum())) <= left:
            left -= found
            byte += 64
            bits = np.unpackbits(self._high[byte : byte + 64], bitorder="little")
        high = 8 * byte + int(np.flatnonzero(bits)[left]) - index
        start = index * self.low
        bits = np.unpackbits(self._lows[start // 8 : (start + self.low + 7) // 8], bitorder="little")[start % 8 :][: self.low]
        return self.least + (high << self.low) + int(bits @ (1 << np.arange(self.low)))
