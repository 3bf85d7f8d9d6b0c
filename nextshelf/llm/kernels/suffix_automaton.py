"""A word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# The location of a passage in the corpus. Keys sort in corpus order.
PassageKey = tuple[int, int]


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions (``moves``), suffix link (``links``), longest string length
    (``lengths``) and first end position (``first_ends``). The passage with key ``places[i]`` starts
    at position ``offsets[i]``."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    places: list[PassageKey]
    offsets: list[int]

    @classmethod
    def of(cls, passages: dict[PassageKey, list[bytes]]) -> "SuffixAutomaton":
        """Build the automaton, using each key as a sentinel so that no match spans two passages."""
        automaton = cls([{}], [-1], [0], [-1], sorted(passages), [0])
        last = 0
        for key in automaton.places:
            last = automaton._extend(last, [*passages[key], key])
            automaton.offsets.append(automaton.lengths[last])
        return automaton

    def matching_statistics(
        self, words: Iterable[bytes], key: PassageKey
    ) -> Iterator[int]:
        """Yield the length of the longest suffix at each word that occurs earlier in the corpus."""
        transitions, links, lengths, first_ends, keys, offsets = self
        index = bisect_left(keys, key)
        end_limit = offsets[index]
        limit_step = int(keys[index : index + 1] == [key])
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            while first_ends[state] >= end_limit:
                state = links[state]
                match_length = lengths[state]
            end_limit += limit_step
            yield match_length

    def _extend(self, last: int, words: list) -> int:
        transitions, links, lengths, first_ends = self[:4]
        for position, word in enumerate(words, lengths[last]):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return last


def maximal_spans(
    match_lengths: Iterable[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each right-maximal match of at least ``min_length`` words."""
    prev_length = 0
    for position, match_length in enumerate([*match_lengths, 0]):
        if match_length <= prev_length >= min_length:
            yield position - prev_length, position
        prev_length = match_length
