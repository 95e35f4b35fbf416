"""Fuzzy matching of possibly misspelled words against a lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Above this size, the automaton's transition cache is cleared and rebuilt on demand.
MAX_TRANSITIONS = 200_000
MASKS = frozenset("0123456789@$*_")
CODE_POINTS = 0x110000


class Term(NamedTuple):
    """A lexicon word, or a prefix if ``is_stem`` is set, matched within an edit distance of ``edits``.

    ``weight`` and ``misspelled_weight`` are the probabilities that an exact or misspelled occurrence makes a
    text toxic. For a term that also has benign uses, they are scaled by ``lone_share`` when no other match
    corroborates it.
    """

    text: str
    is_stem: bool = False
    edits: int = 1
    weight: float = 0.9
    misspelled_weight: float = 0.5
    lone_share: float = 1.0


class _TrieNode:
    """A trie node. ``slack`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self, takes_any_ending: bool = False):
        self.children: dict[str, _TrieNode] = {}
        self.ending: _TrieNode | None = None
        self.takes_any_ending = takes_any_ending
        self.terms: list[int] = []
        self.slack = 0


class LexiconMatcher:
    """A lazily built DFA for the intersection of a Levenshtein automaton with the lexicon's trie.

    A state maps each trie node reachable from the input so far to its minimum edit distance. States and
    transitions are cached, so a typical non-matching word is rejected after a few dictionary lookups.
    """

    def __init__(self, terms: Sequence[Term]):
        self._terms = terms
        self._root = _TrieNode()
        for term_idx, term in enumerate(terms):
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            if term.is_stem:
                path[-1].ending = path[-1].ending or _TrieNode(takes_any_ending=True)
                path.append(path[-1].ending)
            path[-1].terms.append(term_idx)
            for node in path:
                node.slack = max(node.slack, term.edits)
        self._forget()

    def matches(self, word: str) -> list[tuple[int, int]]:
        """Return (term index, edit distance) for every term that matches the word."""
        if self._transitions > MAX_TRANSITIONS:
            self._forget()
        transitions, active_nodes, accepted = self._start
        for char in word:
            if char not in transitions:
                transitions[char] = self._step(active_nodes, char)
            transitions, active_nodes, accepted = transitions[char]
            if not active_nodes:
                break
        return accepted

    def have_matches(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the words ``code_points[start:end]`` that match any term.

        Words must be non-empty. They advance in lockstep, so each distinct transition is looked up once per step.
        """
        has_match = np.zeros(len(starts), bool)
        states, state_idx, word_idx, pos = (
            [self._start],
            np.zeros_like(starts),
            np.arange(len(starts)),
            starts,
        )
        while len(word_idx):
            transitions = pa.array(
                state_idx * CODE_POINTS + code_points[pos]
            ).dictionary_encode()
            unique_transitions = (
                divmod(key, CODE_POINTS)
                for key in transitions.dictionary.to_numpy().tolist()
            )
            targets = [
                self._move(states[source_idx], chr(code_point))
                for source_idx, code_point in unique_transitions
            ]
            _, first_indices, inverse = np.unique(
                list(map(id, targets)), return_index=True, return_inverse=True
            )
            states, state_idx = [targets[i] for i in first_indices], inverse[
                transitions.indices.to_numpy()
            ]
            is_live, is_accepting = np.array(
                [(bool(nodes), bool(terms)) for _, nodes, terms in states]
            ).T
            is_last = pos + 1 == ends[word_idx]
            has_match[word_idx[is_last & is_accepting[state_idx]]] = True
            remaining = np.flatnonzero(~is_last & is_live[state_idx])
            state_idx = state_idx[remaining]
            word_idx = word_idx[remaining]
            pos = pos[remaining] + 1
        return has_match

    def masked(self, word: str) -> list[int]:
        """Return indices of terms that match with one letter masked by a digit or symbol, ignoring ``edits``."""
        if MASKS.isdisjoint(word) or MASKS.issuperset(word):
            return []
        stem_matches, exact_nodes, masked_nodes = [], [self._root], []
        for char in word:
            masked_nodes = [
                node.children[char] for node in masked_nodes if char in node.children
            ]
            if char in MASKS:
                masked_nodes += [
                    child
                    for node in exact_nodes
                    for key, child in node.children.items()
                    if key.isalpha()
                ]
            exact_nodes = [
                node.children[char] for node in exact_nodes if char in node.children
            ]
            if not exact_nodes and not masked_nodes:
                break
            stem_matches += [
                term_idx
                for node in masked_nodes
                if node.ending
                for term_idx in node.ending.terms
            ]
        return stem_matches + [
            term_idx for node in masked_nodes for term_idx in node.terms
        ]

    def _forget(self) -> None:
        self._states, self._transitions, active_nodes = {}, 0, {}
        self._reach(active_nodes, self._root, 0)
        self._start = self._state(active_nodes)

    def _reach(
        self, active_nodes: dict[_TrieNode, int], node: _TrieNode, edits: int
    ) -> None:
        """Add a node and its epsilon closure, including descendants reachable by deletions."""
        if edits < active_nodes.get(node, node.slack + 1):
            active_nodes[node] = edits
            if node.ending:
                self._reach(active_nodes, node.ending, edits)
            for child in node.children.values():
                self._reach(active_nodes, child, edits + 1)

    def _move(self, state: tuple, char: str) -> tuple:
        transitions, active_nodes, _ = state
        if char not in transitions:
            if self._transitions > MAX_TRANSITIONS:
                self._forget()
            transitions[char] = self._step(active_nodes, char)
        return transitions[char]

    def _step(self, active_nodes: dict[_TrieNode, int], char: str) -> tuple:
        self._transitions += 1
        next_nodes = {}
        for node, edits in active_nodes.items():
            self._reach(next_nodes, node, edits + (not node.takes_any_ending))
            for expected, child in node.children.items():
                self._reach(next_nodes, child, edits + (char != expected))
        return self._state(next_nodes)

    def _state(self, active_nodes: dict[_TrieNode, int]) -> tuple:
        accepted = [
            (term_idx, edits)
            for node, edits in active_nodes.items()
            for term_idx in node.terms
            if edits <= self._terms[term_idx].edits
        ]
        return self._states.setdefault(
            frozenset(active_nodes.items()), ({}, active_nodes, sorted(accepted))
        )
