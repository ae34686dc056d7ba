"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Glushkov's construction turns each character of a pattern into a *position* of an epsilon-free NFA.
Subset construction converts the NFA to a DFA, and Moore's partition refinement minimises it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import isqrt
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it safely delimits texts scanned in one batch.
SEPARATOR = b"\xff"

_REGEX_TOKEN = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\((?:\?i?:)?|\{\d+(?:,\d*)?\}|.", re.DOTALL
)
_REPEAT = re.compile(rb"\{(\d+)(,?)(\d*)\}")
_SHORT_REPEATS = {b"?": b"{0,1}", b"*": b"{0,}", b"+": b"{1,}"}
_UNSUPPORTED = re.compile(rb"[\^$?*+]|\\[bBAZz1-9]|\{\d.*")
_MAX_STATES = 50_000


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _Positions:
    """Glushkov NFA builder that tracks the bytes each position matches and the transitions between positions."""

    def __init__(self) -> None:
        self.matches: list[list[bool]] = []
        self.moves: set[tuple[int, int]] = set()

    def add(self, pattern: str) -> _Fragment:
        self._tokens, self._at = [
            *_REGEX_TOKEN.findall(pattern.encode("ascii")),
            b")",
        ], 0
        fragment = self._group(re.NOFLAG)
        if self._at != len(self._tokens):
            raise ValueError(f"The brackets of {pattern!r} do not match.")
        return fragment

    def _group(self, flags: re.RegexFlag) -> _Fragment:
        alternatives = [_Fragment()]
        while (token := self._peek()) != b")":
            if token == b"|":
                self._at += 1
                alternatives.append(_Fragment())
            else:
                alternatives[-1] = self._then(alternatives[-1], self._repeated(flags))
        self._at += 1
        first_sets, last_sets, optional_flags = zip(*alternatives)
        return _Fragment(
            frozenset.union(*first_sets),
            frozenset.union(*last_sets),
            any(optional_flags),
        )

    def _peek(self) -> bytes:
        return self._tokens[min(self._at, len(self._tokens) - 1)]

    def _repeated(self, flags: re.RegexFlag) -> _Fragment:
        start = self._at
        copies = [self._atom(flags)]
        quantifier = _REPEAT.fullmatch(_SHORT_REPEATS.get(self._peek(), self._peek()))
        if not quantifier:
            return copies[0]
        min_repeats = int(quantifier[1])
        unbounded = quantifier[2] and not quantifier[3]
        num_copies = (
            max(min_repeats, 1) if unbounded else int(quantifier[3] or min_repeats)
        )
        while len(copies) < num_copies:
            self._at = start
            copies.append(self._atom(flags))
        self._at += 1
        if unbounded:
            self._then(copies[-1], copies[-1])
        fragment = _Fragment()
        for index, copy in reversed(list(enumerate(copies[:num_copies]))):
            fragment = self._then(copy, fragment)
            fragment = fragment._replace(
                optional=fragment.optional or index >= min_repeats
            )
        return fragment

    def _atom(self, flags: re.RegexFlag) -> _Fragment:
        token = self._peek()
        self._at += 1
        if token.startswith(b"("):
            return self._group(re.IGNORECASE if token == b"(?i:" else flags)
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(
                "Anchors, look-arounds, back-references and lazy repeats are not supported."
            )
        regex = re.compile(token, flags)
        self.matches.append(
            [
                byte != SEPARATOR[0] and bool(regex.fullmatch(bytes([byte])))
                for byte in range(256)
            ]
        )
        position_set = frozenset([len(self.matches) - 1])
        return _Fragment(position_set, position_set, False)

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.moves.update(
            (source, target) for source in left.last for target in right.first
        )
        first = left.first | right.first if left.optional else left.first
        last = left.last | right.last if right.optional else right.last
        return _Fragment(first, last, left.optional and right.optional)


@dataclass(frozen=True)
class Automaton:
    """A byte-level DFA whose start state is 0.

    ``transitions[state, byte]`` is the next state, and ``accepts[state, pattern]`` is true if that pattern has matched.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _accepting(self) -> set[int]:
        return set(np.flatnonzero(self.accepts.any(axis=1)).tolist())

    @cached_property
    def _dead(self) -> set[int]:
        return {
            state for state, row in enumerate(self._rows) if set(row) == {state}
        } - self._accepting

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is no match."""
        state, end = 0, start
        for offset in range(start, len(data)):
            state = self._rows[state][data[offset]]
            if state in self._accepting:
                end = offset + 1
            elif state in self._dead:
                break
        return end

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into chunks that are scanned speculatively from the start state in one vectorised pass.
        Each chunk is then rescanned from the previous chunk's actual end state until the two scans converge.
        """
        chunk_size = isqrt(len(data)) // 2 + 1
        chunks = (
            np.frombuffer(data + bytes(-len(data) % chunk_size), np.uint8)
            .reshape(-1, chunk_size)
            .T.copy()
        )
        table = self.transitions.ravel()
        chunk_states = np.empty(chunks.shape, table.dtype)
        current = np.zeros(chunks.shape[1], np.intp)
        for step, input_bytes in enumerate(chunks):
            chunk_states[step] = current[:] = table[current << 8 | input_bytes]
        states = chunk_states.T.ravel()[: len(data)]
        for chunk_start in range(chunk_size, len(data), chunk_size):
            state = states[chunk_start - 1]
            for offset in range(chunk_start, min(chunk_start + chunk_size, len(data))):
                state = self._rows[state][data[offset]]
                if state == states[offset]:
                    break
                states[offset] = state
        return states


def _minimise_states(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states, keeping the start state first."""
    signatures, num_blocks = accepts, 0
    while True:
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        blocks = np.argsort(np.argsort(representatives))[blocks.ravel()]
        if len(representatives) == num_blocks:
            return (
                blocks[transitions[np.sort(representatives)]],
                accepts[np.sort(representatives)],
            )
        signatures = np.column_stack([blocks, blocks[transitions]])
        num_blocks = len(representatives)


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile ASCII patterns into one DFA. Supports character classes, groups, ``(?i:``, ``|`` and quantifiers.

    With ``anywhere`` a match may begin at any byte, not just the first. With ``backwards`` the DFA scans reversed data.
    """
    positions = _Positions()
    fragments = [positions.add(pattern) for pattern in patterns]
    if backwards:
        fragments = [
            _Fragment(last, first, optional) for first, last, optional in fragments
        ]
    start = len(positions.matches)
    follows = np.zeros((start + 1, start + 1), bool)
    for edge in positions.moves:
        follows[edge[::-1] if backwards else edge] = True
    nfa_accepts = np.zeros((start + 1, len(patterns)), bool)
    for pattern_id, fragment in enumerate(fragments):
        follows[start, list(fragment.first)] = nfa_accepts[
            list(fragment.last), pattern_id
        ] = True
        nfa_accepts[start, pattern_id] = fragment.optional
    follows[start, start] = anywhere
    # Bytes that match the same positions form an equivalence class and share a column during construction.
    classes, byte_to_class = np.unique(
        np.array([*positions.matches, [True] * 256]).T, axis=0, return_inverse=True
    )

    subsets = [np.arange(start + 1) == start]
    state_ids = {subsets[0].tobytes(): 0}
    transitions = []
    for subset in subsets:
        row = []
        for next_subset in classes & follows[subset].any(axis=0):
            row.append(state_ids.setdefault(next_subset.tobytes(), len(subsets)))
            if row[-1] == len(subsets):
                subsets.append(next_subset.copy())
        transitions.append(row)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need over {_MAX_STATES} states; use fewer counted repeats."
            )
    table, accepts = _minimise_states(
        np.array(transitions), np.array(subsets) @ nfa_accepts
    )
    return Automaton(
        np.ascontiguousarray(table[:, byte_to_class.ravel()], np.uint16), accepts
    )
