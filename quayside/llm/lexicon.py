"""Exact and fuzzy matching of lexicon terms in texts, within a single task.

Each distinct word is a Levenshtein automaton, stored as one bit vector of states per edit count (Wu
and Manber, "Fast text searching allowing errors", 1992). All automata traverse the lexicon's trie
together, and a branch is pruned as soon as none of them has an active state in it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import Words, is_ascii_letter, concat_ranges

# A term with this suffix is a stem, and matches every longer word that starts with it.
STEM_MARK = "+"
# At this limit, the states of any word within two edits of a whole term fit in 32 bits.
MAX_TERM_LETTERS = 29
_STATE_BITS = 32

# Characters that are substituted for letters to evade filters.
_LEETSPEAK_MAP = str.maketrans("013457$", "oieasts")


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 for short terms (too many false positives) and stems (already broad)."""
    return 0 if term.endswith(STEM_MARK) or len(term) < 5 else 1 if len(term) < 9 else 2


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag separator bytes: Unicode punctuation, emoji, and non-alphanumeric ASCII except ``*`` or ``$`` within a word."""
    in_word = (
        (data >= 0x80)
        | is_ascii_letter(data)
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    # The UTF-8 lead bytes of U+0080 to U+00BF, of U+2000 to U+2FFF, and of the supplementary planes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_word[
            np.minimum(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
                len(data) - 1,
            )
        ] = False
    in_word[1:-1] |= (
        ((data[1:-1] == ord("*")) | (data[1:-1] == ord("$")))
        & in_word[:-2]
        & in_word[2:]
    )
    return ~in_word


@dataclass(frozen=True)
class Tokens:
    """Texts tokenized on whitespace and punctuation. ``numbers`` are word indices into the lowercase ``vocabulary``."""

    words: Words
    vocabulary: pa.StringArray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.of(pc.ascii_lower(texts), _is_separator)
        encoded = words.spellings().dictionary_encode()
        lowercased = pc.utf8_lower(
            encoded.dictionary.cast(pa.string())
        ).dictionary_encode()
        return cls(
            words,
            lowercased.dictionary,
            lowercased.indices.to_numpy()[encoded.indices.to_numpy()],
        )


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    edits: int = 0
    """The maximum edit distance allowed by any term in this subtree."""
    shortest: int = _STATE_BITS
    """The minimum length of a word that can match a term in this subtree."""
    terms: list[int] = field(default_factory=list)


class Lexicon:
    """A trie of lowercase ``terms``, with an allowlist of ``ordinary`` words that resemble a term but never match."""

    def __init__(self, terms: Iterable[str], ordinary: Iterable[str] = ()):
        self.terms = sorted(set(terms))
        self.ordinary = sorted(set(ordinary))
        self._root = _Node()
        for term_id, term in enumerate(self.terms):
            if not 0 < len(term.removesuffix(STEM_MARK)) <= MAX_TERM_LETTERS:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LETTERS} letters: {term!r}"
                )
            path = [self._root]
            for letter in term.removesuffix(STEM_MARK).translate(_LEETSPEAK_MAP):
                path.append(path[-1].children.setdefault(letter, _Node()))
            for node in path:
                node.edits = max(node.edits, allowed_edits(term))
                node.shortest = min(node.shortest, len(term) - allowed_edits(term))
            path[-1].terms.append(term_id)

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (-1 if none matches) and the edit distance to it.

        An exact match takes precedence over a stem match, and a stem match over a fuzzy match.
        """
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        letter_masks = self._letter_places(words, lengths)
        accept_masks = np.uint32(1) << lengths.astype(np.uint32)
        best_terms = np.full(len(words), -1)
        best_costs = np.full(len(words), np.inf)

        def update_best_match(matched: np.ndarray, term_id: int, cost: float) -> None:
            matched = matched[cost < best_costs[matched]]
            best_terms[matched], best_costs[matched] = term_id, cost

        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(self._root.edits + 1)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active, states = stack.pop()
            for term_id in node.terms:
                if self.terms[term_id].endswith(STEM_MARK):
                    update_best_match(
                        active[states[0] & ~accept_masks[active] != 0], term_id, 0.5
                    )
                    continue
                for edits in range(allowed_edits(self.terms[term_id]) + 1):
                    update_best_match(
                        active[states[edits] & accept_masks[active] != 0],
                        term_id,
                        edits,
                    )
            active_lengths = lengths[active]
            for letter, child in node.children.items():
                next_states = _advance_states(
                    states[: child.edits + 1], letter_masks[letter][active]
                )
                if len(
                    still_active := np.flatnonzero(
                        (next_states[-1] != 0) & (active_lengths >= child.shortest)
                    )
                ):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [state[still_active] for state in next_states],
                        )
                    )

        matched = np.flatnonzero(best_terms >= 0)
        is_allowlisted = pc.is_in(
            words.take(matched), pa.array(self.ordinary, pa.string())
        )
        best_terms[matched[is_allowlisted.to_numpy(zero_copy_only=False)]] = -1
        return best_terms, np.where(best_terms >= 0, best_costs, 0).astype(np.int32)

    def _letter_places(
        self, words: pa.StringArray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each letter of the terms to a per-word bitmask of the states entered by matching that letter."""
        alphabet = sorted(set("".join(self.terms).translate(_LEETSPEAK_MAP)))
        alphabet_index = np.zeros(0x110000, np.int32)
        alphabet_index[[ord(letter) for letter in alphabet]] = range(
            1, len(alphabet) + 1
        )
        alphabet_index[list(_LEETSPEAK_MAP)] = alphabet_index[
            list(_LEETSPEAK_MAP.values())
        ]
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        letter_ids = alphabet_index[
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ].astype(np.int64)
        states = np.uint32(1) << concat_ranges(np.ones_like(lengths), lengths).astype(
            np.uint32
        )
        masks = np.zeros((len(alphabet) + 1) * len(words), np.uint32)
        np.add.at(
            masks,
            letter_ids * len(words) + np.repeat(np.arange(len(words)), lengths),
            states,
        )
        return dict(zip(alphabet, masks.reshape(len(alphabet) + 1, len(words))[1:]))


def _advance_states(
    states: list[np.ndarray], letter_mask: np.ndarray
) -> list[np.ndarray]:
    """Advance the states by one letter of a term, through a match or one more insertion, substitution or deletion."""
    next_states = [(states[0] << 1) & letter_mask]
    for prev_level, state in zip(states, states[1:]):
        next_states.append(
            (state << 1) & letter_mask
            | prev_level
            | (prev_level | next_states[-1]) << 1
        )
    return next_states
