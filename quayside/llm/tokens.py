"""Encode texts as token ids inside a Spark task, using a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from quayside.llm.words import (
    Words,
    is_ascii_letter,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

# If this encodes correctly word by word, the tokenizer ignores whitespace and case, and splits on punctuation.
_PROBE = " It's  The\tsame\n\nsame, 12 3\r\nnaïve \N{COMBINING ACUTE ACCENT}word\x0b- ' s\x0c. Etc. e.g., a.m...A.B."
_WORD_BREAK = "\n"
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 2**20


def load_tokenizer(path: str) -> tuple[Tokenizer, int | None]:
    """Return the tokenizer with truncation and padding off, plus a word separator id if per-word encoding is safe."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.token_to_id(_WORD_BREAK) is None and not any(
        re.search(r"^[A-Za-z]|[\s.,]", text) for text in added_tokens
    ):
        word_tokenizer = Tokenizer.from_str(tokenizer.to_str())
        word_tokenizer.add_special_tokens([AddedToken(_WORD_BREAK, normalized=False)])
        encoder_args = word_tokenizer, word_tokenizer.token_to_id(_WORD_BREAK)
        ids, _ = Encoder(*encoder_args).encode(pa.array([_PROBE]))
        if ids.tolist() == tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            return encoder_args
    return tokenizer, None


class Encoder:
    """Encodes slices of texts. Given a ``separator_id``, it caches ids per word and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer, separator_id: int | None):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._word_break = separator_id
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._word_break is None:
            encoded = [self._ask(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = _normalize_words(texts)
        cache_idx = self._learn(words.spellings())
        lengths = self._lengths[cache_idx]
        return self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_idx], lengths)
        ], run_sums(lengths, words.bounds)

    def _ask(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return the cache index of every word."""
        num_cached = (
            len(self._words)
            if len(self._words) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        cached_words = self._words[:num_cached]
        dict_encoded = words.dictionary_encode()
        dict_idx = (
            pc.index_in(cached_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        new_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = num_cached + np.arange(len(new_words))

        ids = [self._ids[: self._lengths[:num_cached].sum()]]
        lengths = [self._lengths[:num_cached]]
        for batch in batched(
            new_words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            batch_ids = self._ask(_WORD_BREAK.join(batch) + _WORD_BREAK)
            ids.append(batch_ids[batch_ids != self._word_break])
            lengths.append(
                np.diff(np.flatnonzero(batch_ids == self._word_break), prepend=-1) - 1
            )
        self._words = pa.concat_arrays([cached_words, new_words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_idx[dict_encoded.indices.to_numpy()]


def _normalize_words(texts: pa.Array) -> Words:
    """Split into words, lowercasing first letters and splitting off periods and commas to reduce cardinality."""

    def continues_word(data: np.ndarray) -> np.ndarray:
        return ~is_ascii_letter(data[:-1]) | (data[1:] != ord(".")) & (
            data[1:] != ord(",")
        )

    words = Words.of(texts, clings=continues_word)
    data = np.append(words.data, np.uint8(0))
    # Skip letters followed by a non-ASCII byte: a combining accent may compose with only one case of the letter.
    data[
        words.starts[
            is_ascii_letter(data[words.starts]) & (data[words.starts + 1] < 0x80)
        ]
    ] |= 0x20
    return replace(words, data=data[:-1])
