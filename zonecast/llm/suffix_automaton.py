"""Word-level suffix automaton for a shard of passages (Blumer et al., 1985)."""

import pickle
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Words are never empty, so this separator prevents matches across passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """An automaton that recognises every substring of its passages and tracks first occurrences.

    Each word has an integer position that defines its order in the corpus. A state represents
    substrings of up to `length` words with the same end positions. `link` is its suffix link, and
    `first_end` is the end of its first occurrence in the concatenated passages. `extents` holds
    each passage's start position and size.
    """

    edges: list[dict[bytes, int]]
    link: list[int]
    length: list[int]
    first_end: list[int]
    extents: list[tuple[int, int]]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, list[bytes]]]) -> "SuffixAutomaton":
        """Build the automaton in linear time from (position, words) pairs sorted by position."""
        edges = [{}]
        link = [-1]
        length = [0]
        first_end = [0]
        extents = []
        tokens, interned = [], {}
        for position, words in passages:
            extents.append((position, len(words) + 1))
            tokens += [*map(interned.setdefault, words, words), _SEPARATOR]
        last = 0
        for end, word in enumerate(tokens):
            state, last = last, len(edges)
            edges.append({})
            length.append(end + 1)
            first_end.append(end)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                link.append(0)
            elif length[target] == length[state] + 1:
                link.append(target)
            else:
                # Only the shorter substrings of `target` also end here, so move them to a clone.
                clone = last + 1
                edges.append(edges[target].copy())
                length.append(length[state] + 1)
                first_end.append(first_end[target])
                link += [clone, link[target]]
                link[target] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = link[state]
        return cls(edges, link, length, first_end, extents)

    def to_bytes(self) -> bytes:
        """Serialize the automaton for transfer between tasks of the same application."""
        return zlib.compress(pickle.dumps(tuple(self)), 1)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton produced by `to_bytes`."""
        return cls(*pickle.loads(zlib.decompress(payload)))

    def matching_statistics(
        self, passages: Iterable[tuple[int, list[bytes]]]
    ) -> Iterator[list[int]]:
        """Yield, per passage, the length in words of the longest match ending at each word.

        A match must also occur at an earlier position in the corpus.
        """
        edges, link, length, first_end, extents = self
        positions = [
            position
            for start, size in extents
            for position in range(start, start + size)
        ]
        for start, words in passages:
            state, match_length, match_lengths = 0, 0, []
            for position, word in enumerate(words, start):
                while True:
                    target = edges[state].get(word)
                    if target and positions[first_end[target]] < position:
                        state, match_length = target, match_length + 1
                        break
                    if not state:
                        break
                    state = link[state]
                    match_length = length[state]
                match_lengths.append(match_length)
            yield match_lengths


def find_maximal_matches(
    match_lengths: list[int], min_words: int
) -> list[tuple[int, int]]:
    """Return the spans of matches of at least `min_words` that the next word does not extend."""
    return [
        (end - length, end)
        for end, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        )
        if length >= min_words and next_length <= length
    ]
