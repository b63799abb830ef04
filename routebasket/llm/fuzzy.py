"""Fuzzy matching of lexicon terms in text, tolerant of misspellings.

A Levenshtein automaton accepts all strings within a given edit distance of a word (Schulz and Mihov, 2002). When
intersected with a trie of the lexicon, each state is the set of trie nodes reachable from the input so far, each
with its minimum edit count. States are built lazily and assigned integer IDs, so consuming a character is a single
transition table lookup, vectorized over all words in a slice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from routebasket.llm.arrays import find_true_runs

# A mask character between two letters is treated as part of the word, as in "m*ron".
MASK_CHARS = "@$*!"
WORD_PATTERN = re.compile(rf"[^\W_]+(?:[{MASK_CHARS}][^\W_]+)*")
# A term ending in this wildcard is a stem: it matches as an exact prefix, with no edits allowed.
STEM_WILDCARD = "*"
MAX_STATES = 200_000
DEAD, START, UNKNOWN = 0, 1, -1


def allowed_edits(term: str) -> int:
    return (
        0
        if term.endswith(STEM_WILDCARD) or len(term) < 4
        else 1 if len(term) < 8 else 2
    )


@dataclass(eq=False)
class _Node:
    children: dict[int, _Node] = field(default_factory=dict)
    term: int | None = None
    # Self-looping node that consumes the rest of the word if a stem ends here.
    after_stem: _Node | None = None
    # Maximum edit distance allowed by any term in this subtree.
    budget: int = 0


class LexiconAutomaton:
    """Match lowercase words to terms. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        # Symbol 0 is reserved for characters that appear in no term.
        alphabet = {
            char: symbol for symbol, char in enumerate(sorted(set("".join(terms))), 1)
        }
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbols[[ord(char) for char in alphabet]] = list(alphabet.values())
        self._is_letter = np.array(
            [chr(codepoint).isalnum() for codepoint in range(1 << 17)]
        )
        self._root = _Node()
        for term_idx, term in enumerate(terms):
            path = [self._root]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(alphabet[char], _Node()))
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
            if term.endswith(STEM_WILDCARD):
                path[-1].after_stem = wildcard_node = _Node(term=term_idx)
                wildcard_node.after_stem = wildcard_node
            else:
                path[-1].term = term_idx
        self._forget_states()

    def _forget_states(self) -> None:
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._moves = np.full((2, self._symbols.max() + 1), UNKNOWN, np.int32)
        self._accepts = np.full((2, 2), UNKNOWN, np.int32)
        self._number([])
        self._number([(self._root, None, 0)])

    def _number(self, positions: list[tuple[_Node, int | None, int]]) -> int:
        """Return the state ID for a list of trie positions, registering the state if it is new.

        Each position holds a node, the pending symbol of an incomplete transposition, and the edit count so far.
        """
        min_edits = {}
        while positions:
            node, pending, edits = positions.pop()
            if edits <= node.budget and edits < min_edits.get(
                (node, pending), edits + 1
            ):
                min_edits[node, pending] = edits
                if pending is None and edits < node.budget:
                    positions += [
                        (child, None, edits + 1) for child in node.children.values()
                    ]
        if (state := frozenset(min_edits.items())) not in self._numbers:
            if len(self._states) == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, UNKNOWN)]
                )
                self._accepts = np.vstack(
                    [self._accepts, np.full_like(self._accepts, UNKNOWN)]
                )
            self._numbers[state] = len(self._states)
            self._accepts[len(self._states)] = self._best_term(state)
            self._states.append(state)
        return self._numbers[state]

    def _best_term(self, state: frozenset) -> tuple[int, int]:
        """Return the term index and edit distance of the best match for a word that ends in this state.

        Matches are ranked by fewest edits, then whole words before stems, then the longest term.
        """
        matches = [
            (
                edits,
                self.terms[end.term].endswith(STEM_WILDCARD),
                -len(self.terms[end.term]),
                end.term,
            )
            for (node, pending), edits in state
            for end in (node, node.after_stem)
            if pending is None
            and end
            and end.term is not None
            and edits <= allowed_edits(self.terms[end.term])
        ]
        return (min(matches)[-1], min(matches)[0]) if matches else (UNKNOWN, UNKNOWN)

    def _move(self, state: int, symbol: int) -> int:
        positions = []
        for (node, pending), edits in self._states[state]:
            if pending is not None:
                positions += [(node, None, edits)] * (pending == symbol)
                continue
            positions += [
                (target, None, edits)
                for target in (node.children.get(symbol), node.after_stem)
                if target
            ]
            if edits < node.budget:
                positions.append((node, None, edits + 1))
                for child_symbol, child in node.children.items():
                    positions.append((child, None, edits + 1))
                    if symbol in child.children:
                        positions.append(
                            (child.children[symbol], child_symbol, edits + 1)
                        )
        return self._number(positions)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._moves[states, symbols]
        uncached = np.flatnonzero(next_states == UNKNOWN)
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist(), strict=True)
        ):
            next_state = self._move(state, symbol)
            self._moves[state, symbol] = next_state
        next_states[uncached] = self._moves[states[uncached], symbols[uncached]]
        return next_states

    def search(self, text: str) -> tuple[np.ndarray, ...]:
        """Return the start, length, term index (-1 if unmatched) and edit distance of each word in lowercase text."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        codepoints = np.frombuffer(f"{text} ".encode("utf-32-le"), np.uint32)
        is_word_char = self._is_letter.take(codepoints, mode="clip")
        mask_idx = np.flatnonzero(
            np.logical_or.reduce([codepoints == ord(char) for char in MASK_CHARS])
        )
        is_word_char[mask_idx] = is_word_char[mask_idx - 1] & is_word_char[mask_idx + 1]
        starts, lengths = find_true_runs(is_word_char)
        final_states = np.full(len(starts), DEAD)
        word_idx = np.arange(len(starts))
        states = np.full(len(starts), START)
        depth = 0
        while len(word_idx):
            prev_states = states
            states = self._step(
                states,
                self._symbols.take(codepoints[starts[word_idx] + depth], mode="clip"),
            )
            final_states[word_idx], depth = states, depth + 1
            # A state only self-loops after a stem match, where the rest of the word cannot change the result.
            is_active = (
                (states != DEAD) & (states != prev_states) & (lengths[word_idx] > depth)
            )
            word_idx = word_idx[is_active]
            states = states[is_active]
        return starts, lengths, *self._accepts[final_states].T
