"""Word-level suffix automaton for a shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Accepts every word-level substring of the indexed passages. State 0 is the initial state.

    Each field is indexed by state: ``moves`` maps words to next states, ``link`` is the suffix link, ``length`` is
    the length of the longest substring, and ``earliest`` is the smallest document id containing its substrings.
    """

    moves: list[dict]
    link: list[int]
    length: list[int]
    earliest: list[int]

    def matching_statistics(self, words: Sequence[Hashable], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, considering only documents before ``doc_id``."""
        transitions, link, length, min_doc_id = self
        state = match_len = 0
        match_lengths = []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and min_doc_id[target] < doc_id:
                    state, match_len = target, match_len + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_len = length[state]
            match_lengths.append(match_len)
        return match_lengths

    def repeated_spans(
        self, words: Sequence[Hashable], doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return ``(start, stop)`` for each maximal match of at least ``min_words`` in a document before ``doc_id``."""
        match_lengths = self.matching_statistics(words, doc_id)
        return [
            (stop - match_len, stop)
            for stop, (match_len, next_len) in enumerate(
                zip(match_lengths, [*match_lengths[1:], 0]), 1
            )
            if next_len <= match_len and match_len >= min_words
        ]


def build_automaton(
    passages: Iterable[tuple[int, Sequence[Hashable]]],
) -> SuffixAutomaton:
    """Build a suffix automaton from ``(doc_id, words)`` pairs, which must be sorted by ascending id.

    This ordering guarantees that the document that creates a state is the earliest to contain its substrings.
    """
    transitions, link, length, min_doc_id = automaton = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )
    last = 0
    for doc_id, words in passages:
        # None is a sentinel that prevents matches from crossing passage boundaries.
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            min_doc_id.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            min_doc_id.append(min_doc_id[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
    return automaton
