"""Batch encoding of texts to token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from shelfpress.llm.batches import (
    to_list_array,
    byte_lengths,
    list_lengths,
    lengths_to_offsets,
    segment_sums,
)

_PROBE_TEXT = " It's  a\tprobe:\n\nof 12 Wörds, \r\n\x0b\x0c(AND) 3 more . As e.g., this.One, too..."
_SEPARATOR = "\n"
_WORDS_PER_CALL = 64
# Lowercase Latin-1 letters. A run of these is unchanged by normalization and is never split by pre-tokenization.
_PLAIN_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# Maps an array of whitespace-free words to one list of token ids per word.
WordEncoder = Callable[[pa.Array], pa.Array]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace, and return the words with each text's word offsets.

    To reduce the number of variants per word, a full stop or comma after an ASCII letter starts a new word, and
    ASCII letters are lowercased unless a combining accent could follow.
    """
    offsets = lengths_to_offsets(byte_lengths(texts))
    padded = np.frombuffer(
        b"".join(
            [b" ", *texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), b" "]
        ),
        np.uint8,
    )
    prev_bytes = padded[:-2]
    data = padded[1:-1]
    next_bytes = padded[2:]
    is_whitespace = (padded == ord(" ")) | (padded - ord("\t") < 5)
    is_word_start = is_whitespace[1:] & ~is_whitespace[:-1]
    is_word_start[:-1] |= ((data == ord(".")) | (data == ord(","))) & (
        (prev_bytes | 32) - ord("a") < 26
    )
    is_word_start[offsets] = True
    lowercased = data + ((data - ord("A") < 26) & (next_bytes < 128)) * np.uint8(32)
    boundaries = np.flatnonzero(is_word_start)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(lowercased),
    )
    return words, np.searchsorted(boundaries, offsets)


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> list[np.ndarray]:
    results = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return [np.array(encoding.ids, np.uint32) for (encoding,) in results]


def _encode_joined(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    batches = (
        words[start : start + _WORDS_PER_CALL].to_pylist()
        for start in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    return np.concatenate(
        _encode_each(tokenizer, (_SEPARATOR.join([*batch, ""]) for batch in batches))
    )


def _make_general_word_encoder(full_tokenizer: Tokenizer) -> WordEncoder | None:
    """Build a word encoder that runs the full tokenizer pipeline and delimits words with an added separator token."""
    if full_tokenizer.token_to_id(_SEPARATOR) is not None:
        return None
    tokenizer = Tokenizer(full_tokenizer.model)
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        full_tokenizer.normalizer,
        full_tokenizer.pre_tokenizer,
    )
    tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(words: pa.Array) -> pa.Array:
        ids = _encode_joined(tokenizer, words)
        is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    return encode


def _make_alphabetic_word_encoder(full_tokenizer: Tokenizer) -> WordEncoder | None:
    """Build a fast path that passes alphabetic words directly to a model with an end-of-word suffix (2x faster)."""
    suffix = getattr(full_tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    tokenizer = Tokenizer(full_tokenizer.model)
    tokenizer.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    end_of_word_ids = np.array(
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode(words: pa.Array) -> pa.Array:
        ids = _encode_joined(tokenizer, words)
        return to_list_array(
            ids, np.diff(np.flatnonzero(np.isin(ids, end_of_word_ids)), prepend=-1)
        )

    return encode


class Encoder:
    """Encodes texts to the same token ids as the underlying tokenizer, without adding special tokens.

    A special token that appears literally in a text maps to its id, unless ``specials_as_text`` is set, in which
    case it is encoded as ordinary text.

    If the tokenizer discards whitespace and case, a text's ids are the concatenation of its words' ids. Each distinct
    word is then encoded once and stored in a cache of about ``cache_bytes``, which gives identical ids several times
    faster.
    """

    def __init__(
        self,
        tokenizer_json: str,
        cache_bytes: int = 40 << 20,
        specials_as_text: bool = False,
    ):
        self._definition = tokenizer_json
        self._cache_bytes = cache_bytes
        self._specials_as_text = specials_as_text
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _whole(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _proven(
        self, word_encoder: WordEncoder | None, probe_text: str
    ) -> WordEncoder | None:
        """Return ``word_encoder`` if its output matches the full tokenizer on ``probe_text``, otherwise ``None``."""
        if word_encoder is None or not all(
            token.special for token in self._whole.get_added_tokens_decoder().values()
        ):
            return None
        actual_ids = word_encoder(
            pc.ascii_trim_whitespace(_pretokenize(pa.array([probe_text]))[0])
        ).flatten()
        return (
            word_encoder
            if np.array_equal(actual_ids, *_encode_each(self._whole, [probe_text]))
            else None
        )

    @cached_property
    def _encode_any(self) -> WordEncoder | None:
        return self._proven(_make_general_word_encoder(self._whole), _PROBE_TEXT)

    @cached_property
    def _encode_plain(self) -> WordEncoder | None:
        return (
            self._proven(
                _make_alphabetic_word_encoder(self._whole),
                " ".join([_PLAIN_LETTERS, *_PLAIN_LETTERS]),
            )
            or self._encode_any
        )

    def _cached(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding misses. Eviction keeps older words, which tend to be frequent."""
        while (
            len(self._words)
            and self._words.nbytes + self._ids.nbytes > self._cache_bytes
        ):
            self._words, self._ids = (
                array[: len(array) * 3 // 4] for array in (self._words, self._ids)
            )
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        words = pc.ascii_trim_whitespace(distinct_words.take(misses))
        is_alphabetic = pc.match_substring_regex(
            words, f"^[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        alphabetic_ids = self._encode_plain(words.filter(is_alphabetic))
        other_ids = self._encode_any(words.filter(~is_alphabetic))
        misses = np.concatenate([misses[is_alphabetic], misses[~is_alphabetic]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, alphabetic_ids, other_ids])
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return cache_indices

    def _spelling_specials(self, texts: pa.Array) -> list[int]:
        """Return the indices of texts that may contain a special token. These cannot be encoded word by word."""
        tokens = [
            token.content for token in self._whole.get_added_tokens_decoder().values()
        ]
        if self._specials_as_text or not tokens:
            return []
        has_special_token = pc.match_substring_regex(
            texts, "|".join(rf"\Q{token}\E" for token in tokens), ignore_case=True
        )
        return pc.indices_nonzero(has_special_token).to_pylist()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. A null text gives an empty array."""
        if self._encode_any is None:
            return _encode_each(self._whole, texts.fill_null("").to_pylist())
        encoded = self._word_by_word(texts)
        for index in self._spelling_specials(texts):
            (encoded[index],) = _encode_each(self._whole, [texts[index].as_py()])
        return encoded

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = _pretokenize(texts)
        if len(words) == 0:
            return [np.zeros(0, np.uint32)] * len(texts)
        dict_array = words.dictionary_encode()
        cache_indices = self._cached(dict_array.dictionary)
        ids = self._ids.take(cache_indices).take(dict_array.indices)
        return np.split(
            ids.flatten().to_numpy(),
            np.cumsum(segment_sums(list_lengths(ids), offsets))[:-1],
        )
