"""Online detection of squares (tandem repeats) using a suffix automaton and a link-cut tree.

The tree holds the suffix links. Each state's colour is the position where its strings last ended.
Appending a symbol recolours the path from the new state to the root. This is a link-cut access:
the preferred paths it joins are exactly the segments that shared a colour. If a segment's longest
string has `length` symbols and last ended `distance` positions earlier, the last
`length + distance` symbols have period `distance`. They contain a square if `distance <= length`
and have no smaller period, or the string would have ended later. Total time is O(n log n).
"""

from array import array
from collections.abc import Hashable, Iterable

_NONE, _ROOT = 0, 1
_NO_SYMBOL = object()


class LastOccurrenceAutomaton:
    """Incremental suffix automaton that tracks the last occurrence of each state's strings.

    Each preferred path is a splay tree of states ordered by string length. Its root stores the
    path's colour, and the root's `_up` entry is the path-parent pointer.

    States are indices into flat arrays. In a periodic sequence nearly all have one transition, so
    the first is stored inline in `_symbol` and `_target`, and only additional ones go in a dict.
    """

    def __init__(self) -> None:
        self._fields = [array("i", [_NONE, _NONE]) for _ in range(7)]
        self._length, self._link, self._target, self._colour = self._fields[:4]
        self._left, self._right, self._up = self._fields[4:]
        self._symbol: list = [_NO_SYMBOL, _NO_SYMBOL]
        self._further: dict[int, dict] = {}
        self._whole = _ROOT

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return the (start, period) of each periodic suffix.

        Each spans at least two periods, is reported with its smallest period, and is left-maximal.
        """
        lengths = self._length
        right = self._right
        parents = self._up
        last_ends = self._colour
        child = self._extend(symbol)
        end = lengths[child]
        state = parents[child]
        squares = []
        while state:
            self._splay(state)
            prev_end = last_ends[state]
            if end - prev_end <= lengths[state]:
                squares.append((prev_end - lengths[state], end - prev_end))
            last_ends[right[state]] = prev_end
            right[state] = child
            child, state = state, parents[state]
        last_ends[child] = end
        return squares

    def _extend(self, symbol: Hashable) -> int:
        """Add a state for the full sequence, on its own preferred path."""
        lengths, suffix_links = self._length, self._link
        state = self._whole
        new_state = self._whole = self._new_state(lengths[state] + 1)
        self._symbol[state] = symbol
        while state and not (suffix := self._move(state, symbol)):
            self._set_move(state, symbol, new_state)
            state = suffix_links[state]
        if not state:
            suffix = _ROOT
        elif lengths[suffix] > lengths[state] + 1:
            original = suffix
            suffix = self._split(suffix, lengths[state] + 1)
            while state and self._move(state, symbol) == original:
                self._set_move(state, symbol, suffix)
                state = suffix_links[state]
        suffix_links[new_state] = self._up[new_state] = suffix
        return new_state

    def _move(self, state: int, symbol: Hashable) -> int:
        if self._symbol[state] == symbol:
            return self._target[state]
        return (
            self._further[state].get(symbol, _NONE) if state in self._further else _NONE
        )

    def _set_move(self, state: int, symbol: Hashable, target: int) -> None:
        if self._symbol[state] == symbol:
            self._target[state] = target
        else:
            self._further.setdefault(state, {})[symbol] = target

    def _split(self, state: int, length: int) -> int:
        """Clone `state` for strings of up to `length` symbols, as its parent on the same path."""
        left = self._left
        parents = self._up
        suffix_links = self._link
        clone = self._new_state(length)
        self._symbol[clone], self._target[clone] = (
            self._symbol[state],
            self._target[state],
        )
        if state in self._further:
            self._further[clone] = self._further[state].copy()
        suffix_links[clone], suffix_links[state] = suffix_links[state], clone
        self._splay(state)
        left[clone] = left[state]
        parents[left[clone]] = left[state] = clone
        parents[clone] = state
        return clone

    def _new_state(self, length: int) -> int:
        for field in self._fields:
            field.append(_NONE)
        self._length[-1] = length
        self._symbol.append(_NO_SYMBOL)
        return len(self._symbol) - 1

    def _splay(self, state: int) -> None:
        """Move `state` to the root of its splay tree and copy the previous root's colour to it."""
        left = self._left
        right = self._right
        parents = self._up
        ancestor = state
        while left[parent := parents[state]] == state or right[parent] == state:
            ancestor = parents[parent]
            if left[ancestor] == parent or right[ancestor] == parent:
                is_zig_zig = (left[ancestor] == parent) == (left[parent] == state)
                self._rotate(parent if is_zig_zig else state)
            else:
                ancestor = parent
            self._rotate(state)
        self._colour[state] = self._colour[ancestor]

    def _rotate(self, state: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[state]
        grandparent = parents[state] = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        subtree = same_side[parent] = opposite_side[state]
        parents[subtree] = opposite_side[state] = parent
        parents[parent] = state


def find_maximal_runs(
    symbols: Iterable[Hashable], min_length: int = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run of at least two periods.

    Results are sorted by start and period. A square extended by the next symbol is reported again
    with the same start and period, so a run ends where its square was last reported.
    """
    automaton = LastOccurrenceAutomaton()
    run_ends = {}
    for end, symbol in enumerate(symbols, start=1):
        for start, period in automaton.append(symbol):
            if end - start >= min_length:
                run_ends[start, period] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]
