"""Fuzzy word lookup by intersecting Levenshtein automata with a trie of terms."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerf.llm.arrays import expand_ranges, counts_to_offsets

STEM_MARKER = "-"
MAX_TERM_CHARS = 27
MAX_EDITS = 2
CHARS_PER_EDIT = 5
# Automaton states must fit in 32 bits. Longer words can only match a stem.
MAX_WORD_CHARS = MAX_TERM_CHARS + MAX_EDITS + 1
WORDS_PER_BATCH = 2048


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: one per five characters, up to two, or zero for a stem."""
    return (
        0 if term.endswith(STEM_MARKER) else min(MAX_EDITS, len(term) // CHARS_PER_EDIT)
    )


class LexiconTrie:
    """A trie of distinct terms. A term with a trailing hyphen is a stem and matches by prefix."""

    def __init__(self, terms: Sequence[str]) -> None:
        keys = [term.removesuffix(STEM_MARKER) for term in terms]
        if not all(0 < len(key) <= MAX_TERM_CHARS for key in keys):
            raise ValueError(f"A term has 1 to {MAX_TERM_CHARS} characters")
        prefixes = {key[:n] for key in keys for n in range(len(key) + 1)}
        paths = sorted(prefixes | {""}, key=lambda path: (len(path), path))
        node_by_path = {path: node for node, path in enumerate(paths)}
        code_points = [0, *(ord(path[-1]) for path in paths[1:])]
        self._alphabet, self._letter = np.unique(code_points, return_inverse=True)
        self._children = np.bincount(
            [node_by_path[path[:-1]] for path in paths[1:]], minlength=len(paths)
        )
        self._first_child = 1 + counts_to_offsets(self._children)

        # Per node: the terms that end there, and the edit limit and word lengths allowed in its subtree.
        self._word_term, self._stem_term = np.full((2, len(paths)), -1)
        self._edits_below = np.zeros(len(paths), np.int64)
        self._lengths_below = np.zeros(len(paths), np.uint32)
        self._edits = np.array([allowed_edits(term) for term in terms], np.int64)
        for term_idx, (term, key) in enumerate(zip(terms, keys)):
            nodes = [node_by_path[key[:n]] for n in range(len(key) + 1)]
            edits, is_stem = allowed_edits(term), term != key
            (self._stem_term if is_stem else self._word_term)[nodes[-1]] = term_idx
            max_length = MAX_WORD_CHARS if is_stem else len(key) + edits
            self._edits_below[nodes] = np.maximum(self._edits_below[nodes], edits)
            self._lengths_below[nodes] |= (2 << max_length) - (1 << len(key) - edits)

    def match(self, words: pa.Array) -> np.ndarray:
        """Return all matches as three rows: word index (ascending), term index and edit distance."""
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(words), WORDS_PER_BATCH):
            batch = pc.utf8_slice_codeunits(
                words[start : start + WORDS_PER_BATCH], 0, MAX_WORD_CHARS
            )
            results += [
                matches + [[start], [0], [0]] for matches in self._intersect(batch)
            ]
        matches = np.hstack(results)
        return matches[:, np.argsort(matches[0], kind="stable")]

    def _intersect(self, words: pa.Array) -> list[np.ndarray]:
        """Traverse the trie breadth-first with each word's automaton, pruning branches with no active state.

        Bit i of `states[e]` is set if the current path is within e edits of the word's first i
        characters (Wu and Manber, 1992).
        """
        char_masks, accept_bits = self._letter_places(words)
        word = np.arange(len(words))
        node = np.zeros(len(words), np.int64)
        initial_states = np.uint32(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)]
        )
        states = np.repeat(initial_states, len(words), axis=1)
        matches = []
        while len(word):
            parent = np.repeat(np.arange(len(node)), self._children[node])
            node = expand_ranges(self._first_child[node], self._children[node])
            candidates = np.flatnonzero(
                self._lengths_below[node] & accept_bits[word][parent]
            )
            node = node[candidates]
            word = word[parent[candidates]]
            prev_states = states.take(parent[candidates], axis=1)

            states = (prev_states & char_masks[word, self._letter[node]]) << 1
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            states &= 2 * accept_bits[word] - 1
            active = np.flatnonzero(
                states[self._edits_below[node], np.arange(len(node))]
            )
            node = node[active]
            word = word[active]
            states = states.take(active, axis=1)

            idx = np.flatnonzero((self._stem_term[node] >= 0) & (states[0] > 0))
            matches.append(
                np.stack((word[idx], self._stem_term[node[idx]], np.zeros_like(idx)))
            )
            idx = np.flatnonzero(self._word_term[node] >= 0)
            term = self._word_term[node[idx]]
            distance = (states[:, idx] & accept_bits[word[idx]] == 0).sum(axis=0)
            matches.append(
                np.stack((word[idx], term, distance))[:, distance <= self._edits[term]]
            )
        return matches

    def _letter_places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's position bitmask for every alphabet character, and its accepting-state bit."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        char_idx = np.minimum(
            np.searchsorted(self._alphabet, code_points), len(self._alphabet) - 1
        )
        in_alphabet = self._alphabet[char_idx] == code_points
        bits = (in_alphabet << expand_ranges(0, lengths)).astype(np.uint32)
        char_masks = np.zeros((len(words), len(self._alphabet)), np.uint32)
        np.add.at(
            char_masks.ravel(),
            np.repeat(np.arange(len(words)) * char_masks.shape[1], lengths) + char_idx,
            bits,
        )
        return char_masks, np.uint32(1) << lengths.astype(np.uint32)
