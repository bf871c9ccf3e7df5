"""Compile regular expressions into a minimal deterministic finite automaton (DFA) over bytes.

Patterns are combined into one NFA (Thompson's construction), converted to a DFA by subset
construction and minimized by partition refinement (Moore). The result is a transition table.

Supports literals, character classes, `.`, groups, `|`, greedy quantifiers and flags `i` and `s`.
Anchors, lookarounds, backreferences and lazy quantifiers are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# Safe as a text delimiter: this byte never occurs in valid UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_ALL_BYTES = frozenset(range(SEPARATOR[0]))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_LANE_BYTES = 250


@dataclass(frozen=True)
class Automaton:
    """DFA with start state 0 and tables `transitions[state, byte]`, `accepts[state, pattern]`."""

    transitions: np.ndarray
    accepts: np.ndarray
    dead_state: int | None

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from state 0. Each lane is
        then rescanned from its actual entry state until it converges with the speculative run.
        """
        padded = np.frombuffer(data + bytes(-len(data) % _LANE_BYTES), np.uint8)
        steps = padded.reshape(-1, _LANE_BYTES).T
        visited = np.empty(steps.shape, np.int32)
        current = np.zeros(steps.shape[1], np.int32)
        for step, symbols in enumerate(steps):
            visited[step] = current = self.transitions.take((current << 8) | symbols)
        visited = visited.T.ravel()[: len(data)]

        table = memoryview(self.transitions)
        visited_view = memoryview(visited)
        pos = _LANE_BYTES
        while pos < len(data):
            state = table[visited_view[pos - 1], data[pos]]
            if state == visited_view[pos]:
                pos += _LANE_BYTES - pos % _LANE_BYTES
            else:
                visited_view[pos] = state
                pos += 1
        return visited

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end of the first pattern's longest match at `start`, or `start` if none."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state, end = 0, start
        for pos in range(start, len(data)):
            state = table[state, data[pos]]
            if state == self.dead_state:
                break
            if accepts[state, 0]:
                end = pos + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings matching the pattern."""
    return _minimize_dfa(*_nfa_to_dfa(_NFA([pattern], backwards=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts at the start of each match."""
    nfa = _NFA(patterns, backwards=True)
    nfa.moves[0].append((frozenset(range(256)), 0))
    return _minimize_dfa(*_nfa_to_dfa(nfa))


class _NFA:
    """NFA with byte-set transitions in `moves` and epsilon transitions in `skips`."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.moves = [[]]
        self.skips = [[]]
        self._backwards = backwards
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.finals = [
            self._sequence(tree, self._after(0), tree.state.flags) for tree in trees
        ]

    def closure(self, nodes: set[int]) -> frozenset[int]:
        reachable = set(nodes)
        while nodes:
            nodes = {
                target for node in nodes for target in self.skips[node]
            } - reachable
            reachable |= nodes
        return frozenset(reachable)

    def _after(self, *sources: int) -> int:
        node = len(self.moves)
        self.moves.append([])
        self.skips.append([])
        for source in sources:
            self.skips[source].append(node)
        return node

    def _sequence(self, items, node: int, flags: int) -> int:
        for opcode, value in reversed(items) if self._backwards else items:
            node = self._item(opcode, value, node, flags)
        return node

    def _item(self, opcode, value, node: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, added_flags, removed_flags, items = value
            return self._sequence(items, node, (flags | added_flags) & ~removed_flags)
        if opcode is syntax.BRANCH:
            return self._after(
                *[self._sequence(items, node, flags) for items in value[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, items = value
            for _ in range(min_repeats):
                node = self._sequence(items, node, flags)
            if max_repeats is syntax.MAXREPEAT:
                loop_node = self._after(node)
                self.skips[self._sequence(items, loop_node, flags)].append(loop_node)
                return self._after(loop_node)
            exit_nodes = [node]
            for _ in range(max_repeats - min_repeats):
                exit_nodes.append(self._sequence(items, exit_nodes[-1], flags))
            return self._after(*exit_nodes)
        target = self._after()
        self.moves[node].append((_get_byte_set(opcode, value, flags), target))
        return target


def _get_byte_set(opcode, value, flags: int) -> frozenset[int]:
    if opcode is syntax.IN:
        members = [
            _get_byte_set(*item, flags)
            for item in value
            if item[0] is not syntax.NEGATE
        ]
        symbols = frozenset().union(*members)
        return _ALL_BYTES - symbols if value[0][0] is syntax.NEGATE else symbols
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _get_byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - set(b"\n")
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[value], bytes(_ALL_BYTES))))
    if opcode not in (syntax.LITERAL, syntax.RANGE):
        raise ValueError(f"an automaton cannot match {str(opcode).lower()}")
    symbols = bytes(
        [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
    )
    return _ALL_BYTES & set(
        symbols + symbols.swapcase() if flags & re.IGNORECASE else symbols
    )


def _nfa_to_dfa(nfa: _NFA) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = {symbols for moves in nfa.moves for symbols, _ in moves} | {_ALL_BYTES}
    membership = [[byte in symbols for symbols in byte_sets] for byte in range(256)]
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure({0})]
    state_ids, table = {subsets[0]: 0}, []
    for subset in subsets:
        moves = [move for node in subset for move in nfa.moves[node]]
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                {target for symbols, target in moves if byte in symbols}
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            table.append(state_ids[next_subset])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
    accepts = [[final in subset for final in nfa.finals] for subset in subsets]
    return np.reshape(table, (len(subsets), -1)), np.array(accepts), byte_class.ravel()


def _minimize_dfa(
    table: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray
) -> Automaton:
    """Minimize the DFA by merging equivalent states."""

    def factorize_rows(rows: np.ndarray) -> np.ndarray:
        row_ids = {}
        return np.array(
            [row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows]
        )

    block = factorize_rows(accepts)
    while (
        refined := factorize_rows(np.column_stack([block, block[table]]))
    ).max() > block.max():
        block = refined
    representatives = np.unique(block, return_index=True)[1]
    table, accepts = block[table[representatives]], accepts[representatives]
    trap_states = (state for state, row in enumerate(table) if all(row == state))
    dead_state = next(
        (state for state in trap_states if not accepts[state].any()), None
    )
    return Automaton(
        np.ascontiguousarray(table[:, byte_class], np.int32), accepts, dead_state
    )
