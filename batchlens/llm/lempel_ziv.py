"""Relative Lempel-Ziv parsing of a word sequence against reference blocks."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton that matches any contiguous word sequence in the reference blocks."""

    def __init__(self, blocks: Iterable[Sequence[Hashable]]):
        # Per state: its transitions, the length of its longest substring, and its suffix link.
        transitions = [{}]
        max_lengths = [0]
        suffix_links = [-1]
        last = 0
        for block in blocks:
            for word in (*block, None):
                state, last = last, len(transitions)
                transitions.append({})
                max_lengths.append(max_lengths[state] + 1)
                suffix_links.append(0)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = suffix_links[state]
                if state < 0:
                    continue
                next_state = suffix_links[last] = transitions[state][word]
                if max_lengths[next_state] > max_lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[next_state].copy())
                    max_lengths.append(max_lengths[state] + 1)
                    suffix_links.append(suffix_links[next_state])
                    suffix_links[next_state] = suffix_links[last] = clone
                    while state >= 0 and transitions[state][word] == next_state:
                        transitions[state][word] = clone
                        state = suffix_links[state]
        self._moves = transitions
        self._longest = max_lengths
        self._shorter = suffix_links

    def long_factors(
        self, words: Sequence[Hashable], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each factor of ``words`` with at least ``min_words`` words.

        Each factor is extended greedily while it matches a reference block. Restarting from scratch
        on a mismatch could miss a long match spanning the boundary, so the next factor starts with
        the longest suffix of the previous one that still matches when the new word is appended.
        """
        transitions, state, length = self._moves, 0, 0
        for end, word in enumerate(words):
            if word not in transitions[state]:
                if length >= min_words:
                    yield end - length, end
                while state and word not in transitions[state]:
                    state = self._shorter[state]
                length = self._longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
        if length >= min_words:
            yield len(words) - length, len(words)
