"""Elias-Fano encoding of a sorted list of integers, with constant-time random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are stored verbatim.
The high bits are unary encoded: value ``i`` sets bit ``i + (value >> low_bits)`` of a bit vector. Decoding uses a
select query, which finds the ``i``-th set bit. See Vigna, "Quasi-Succinct Indices" (WSDM 2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Store the position of every Nth set bit so that select only scans from the nearest sample.
_SAMPLE_EVERY = 256
_SAMPLE_TYPE = np.dtype("<u4")
# Header fields: value count, low bits per value, and the byte lengths of the low bits, high bits and samples.
_HEADER = "<IBIII"


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


def _unpack(data: bytes, start: int, stop: int) -> np.ndarray:
    packed = np.frombuffer(data[start // 8 : (stop + 7) // 8], np.uint8)
    return np.unpackbits(packed, bitorder="little")[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """A read-only sequence of non-decreasing unsigned 64-bit integers."""

    count: int
    low_bits: int
    lows: bytes
    highs: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: list[int] | np.ndarray) -> "EliasFano":
        """Encode sorted values. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be sorted.")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros(positions[-1] + 1, np.uint8)
        highs[positions] = 1
        samples = positions[::_SAMPLE_EVERY].astype(_SAMPLE_TYPE).tobytes()
        return cls(
            len(values),
            low_bits,
            _pack(all_bits[:, :low_bits].ravel()),
            _pack(highs),
            samples,
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        samples = np.frombuffer(self.samples, _SAMPLE_TYPE)
        start_sample = start // _SAMPLE_EVERY
        end_sample = -(-stop // _SAMPLE_EVERY)
        start_bit = int(samples[start_sample])
        end_bit = (
            int(samples[end_sample])
            if end_sample < len(samples)
            else len(self.highs) * 8
        )
        positions = start_bit + np.flatnonzero(_unpack(self.highs, start_bit, end_bit))
        return positions[start % _SAMPLE_EVERY :][: stop - start]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values in the index range ``[start, stop)`` without decoding the whole sequence."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} values.")
        if start == stop:
            return np.empty(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack(self.lows, start * self.low_bits, stop * self.low_bits).reshape(
            stop - start, self.low_bits
        )
        lows = (
            bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        ).sum(axis=1, dtype=np.uint64)
        return highs << np.uint64(self.low_bits) | lows

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def to_bytes(self) -> bytes:
        """Serialize the sequence to bytes."""
        parts = (self.lows, self.highs, self.samples)
        return struct.pack(
            _HEADER, self.count, self.low_bits, *map(len, parts)
        ) + b"".join(parts)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize one sequence, leaving the stream positioned just after it."""
        count, low_bits, *sizes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        return cls(count, low_bits, *(stream.read(size) for size in sizes))
