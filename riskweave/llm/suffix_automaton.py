"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each sequence."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, suffix link, longest sequence length, and first document of occurrence."""

    moves: list[dict[str | None, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def build(cls, passages: Iterable[tuple[int, list[str]]]) -> SuffixAutomaton:
        """Build the automaton from ``(doc_id, words)`` pairs, inserted in document order.

        A ``None`` sentinel separates passages, so matches never cross a passage boundary.
        """
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_docs = [0]
        last_state = 0
        for doc_id, words in sorted(passages):
            for word in (*words, None):
                state, last_state = last_state, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last_state
                    state = links[state]
                if state < 0:
                    continue
                next_state = transitions[state][word]
                if lengths[next_state] == lengths[state] + 1:
                    links[last_state] = next_state
                    continue
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                first_docs.append(first_docs[next_state])
                links[next_state] = links[last_state] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = links[state]
        return cls(transitions, links, lengths, first_docs)

    def to_bytes(self) -> bytes:
        return pickle.dumps(tuple(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> SuffixAutomaton:
        return cls(*pickle.loads(data))

    def matching_statistics(
        self, words: Iterable[str], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """For each word, yield the length of the longest match ending there (up to ``max_length``) and its first document."""
        transitions, links, lengths, first_docs = self
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            if match_length > max_length:
                match_length = max_length
                if lengths[links[state]] >= max_length:
                    state = links[state]
            yield match_length, first_docs[state]

    def earlier_spans(
        self, doc_id: int, words: Iterable[str], min_words: int
    ) -> list[tuple[int, int]]:
        """Return maximal ``(start, end)`` spans covered by ``min_words``-word sequences from documents before ``doc_id``."""
        spans = []
        for end, (match_length, first_doc) in enumerate(
            self.matching_statistics(words, min_words), start=1
        ):
            if match_length == min_words and first_doc < doc_id:
                extends_previous = spans and spans[-1][1] >= end - min_words
                spans.append(
                    (spans.pop()[0] if extends_previous else end - min_words, end)
                )
        return spans
