"""A counting quotient filter: a compact, mergeable multiset of fingerprints.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with the
same quotient form a sorted run, shifted right on collision with earlier runs. One bit per slot marks occupied
quotients and another marks run ends, so the n-th run belongs to the n-th occupied quotient. A count above one is
stored as digits in the slots after its remainder. Fingerprints are stored losslessly, so filters of any size merge
exactly.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (SIGMOD 2017). This implementation
replaces the paper's escape sequences with a third bit that marks digit slots, so decoding can be vectorised.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_LOAD = 0.95
_COUNT_BITS = 63
# Header fields: bits per fingerprint, bits per remainder, number of slots.
_HEADER = "<BBQ"


def _count_extra_slots(counts: np.ndarray, remainder_bits: int) -> np.ndarray:
    """Return the number of slots each count needs in addition to its remainder slot."""
    return sum(
        ((counts - 1) >> shift) > 0 for shift in range(0, _COUNT_BITS, remainder_bits)
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(values, prepend=-1))


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter for fingerprints of up to 62 bits."""

    fingerprint_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> "QuotientFilter":
        """Build a filter by counting unsorted fingerprints."""
        return cls.from_counts(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def from_counts(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter that fits the counts. Fingerprints must be distinct and in ascending order."""
        required_slots = int((len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD)
        remainder_bits = max(fingerprint_bits - required_slots.bit_length(), 1)
        mask = (1 << remainder_bits) - 1
        quotients = fingerprints >> remainder_bits
        n_digits = _count_extra_slots(counts, remainder_bits)
        # Each entry starts at its home slot or right after the previous entry, whichever is later.
        packed_starts = np.cumsum(n_digits + 1) - (n_digits + 1)
        starts = packed_starts + np.maximum.accumulate(quotients - packed_starts)
        ends = starts + n_digits
        n_slots = max(
            1 << (fingerprint_bits - remainder_bits), int(ends.max(initial=0)) + 1
        )
        slots, (occupied, run_end, is_digit) = np.zeros(n_slots, np.int64), np.zeros(
            (3, n_slots), bool
        )
        slots[starts] = fingerprints & mask
        for digit_index in range(n_digits.max(initial=0)):
            has_digit = n_digits > digit_index
            digit_slots = starts[has_digit] + digit_index + 1
            slots[digit_slots] = (counts[has_digit] - 1) >> (
                digit_index * remainder_bits
            ) & mask
            is_digit[digit_slots] = True
        occupied[quotients] = True
        run_end[ends[np.diff(quotients, append=-1) != 0]] = True
        return cls(fingerprint_bits, remainder_bits, slots, occupied, run_end, is_digit)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        runs_ended = np.cumsum(self.run_end) - self.run_end
        in_use = np.cumsum(self.occupied) > runs_ended
        starts = np.flatnonzero(in_use & ~self.is_digit)
        quotients = np.flatnonzero(self.occupied)[runs_ended[starts]]
        digit_slots = np.flatnonzero(self.is_digit)
        entry_indices = np.searchsorted(starts, digit_slots) - 1
        counts = np.ones(len(starts), np.int64)
        np.add.at(
            counts,
            entry_indices,
            self.slots[digit_slots]
            << (digit_slots - starts[entry_indices] - 1) * self.remainder_bits,
        )
        return quotients << self.remainder_bits | self.slots[starts], counts

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters, summing the counts per fingerprint. Each is already sorted, so the sort only merges runs."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        run_starts = _find_run_starts(fingerprints[order])
        totals = np.add.reduceat(counts[order], run_starts)
        return cls.from_counts(
            fingerprints[order[run_starts]], totals, filters[0].fingerprint_bits
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter. Each slot takes three metadata bits plus its remainder, padded to whole bytes."""
        remainders = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        metadata_bits = np.packbits([self.occupied, self.run_end, self.is_digit])
        header = struct.pack(
            _HEADER, self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return header + remainders.tobytes() + metadata_bits.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialise a filter written by ``to_bytes``."""
        fingerprint_bits, remainder_bits, n_slots = struct.unpack_from(_HEADER, data)
        width = (remainder_bits + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        slots = np.zeros((n_slots, 8), np.uint8)
        slots[:, :width] = body[: n_slots * width].reshape(n_slots, width)
        metadata_bits = (
            np.unpackbits(body[n_slots * width :], count=3 * n_slots)
            .reshape(3, n_slots)
            .astype(bool)
        )
        return cls(
            fingerprint_bits, remainder_bits, slots.view("<i8").ravel(), *metadata_bits
        )
