"""Text tokenization with a cache that encodes each distinct word once per Python worker."""

import operator
import os
import re
from collections.abc import Callable, Iterable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from helprank.llm.batches import Ragged

ID_TYPE = "<u4"
# Synthetic text covering the whitespace, punctuation and scripts that pre-tokenizers handle differently.
PROBE_TEXT = "  It's a test,  isn't it?\n\nOf the 1,024.5 ﬁne\tCafé é ΟΔΟΣ. a.b,c   x \ny 陪診 😀...\r\n "
# The code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABETS = range(0x530)

_SLOT_BITS = 23
_KEY_BYTES = 24
_KEY_MASKS = (
    np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8([255] * 23 + [0])
).view("<u8")
# Odd multipliers for hashing: the three constants of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def with_end_id(ids: Ragged, end_id: int) -> Ragged:
    return Ragged(
        np.insert(ids.values, ids.offsets[1:], end_id),
        ids.offsets + np.arange(len(ids) + 1),
    )


class WordCache:
    """Caches the token ids of short words in flat arrays. The cache is cleared once it exceeds `most_bytes`.

    The cache is direct-mapped: a word's hash selects one entry, which is a hit only if its bytes match exactly.
    """

    def __init__(self, most_bytes: int = 96 << 20):
        self.most_bytes = most_bytes
        self._size = 0

    def __reduce__(self) -> tuple:
        """Pickle without the cached entries, so executors start with an empty cache."""
        return WordCache, (self.most_bytes,)

    def encode(
        self,
        texts: Ragged,
        split_mask: np.ndarray,
        encode_words: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Encode UTF-8 texts as token ids. A true `split_mask[i]` means that no token spans bytes `i` and `i + 1`."""
        if (
            not self._size
            or self._size * _KEY_BYTES + self._ends[self._size] > self.most_bytes
        ):
            self._clear()
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(is_boundary))

        keys = _to_cache_keys(words)
        slots = (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._entries.take(slots)
        low, middle, high = (self._keys.take(entries, axis=0) ^ keys).T
        if len(
            misses := np.flatnonzero(
                low | middle | high | (words.lengths >= _KEY_BYTES)
            )
        ):
            new_words = pc.dictionary_encode(words.to_bytes().take(misses))
            entries[misses] = self._entries[slots[misses]] = (
                self._size + new_words.indices.to_numpy()
            )
            self._append(encode_words(new_words.dictionary))
            self._keys[entries[misses]] = keys[misses]

        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._ids)]
        ids = Ragged.of_bytes(
            pa.Array.from_buffers(pa.large_binary(), self._size, buffers).take(entries),
            ID_TYPE,
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _clear(self) -> None:
        # Entry 0 is a sentinel for the empty word, which never occurs in a text.
        self._size, self._entries = 1, np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys, self._ids, self._ends = (
            np.zeros((1, 3), np.uint64),
            np.zeros(1, np.uint8),
            np.zeros(2, np.int64),
        )

    def _append(self, ids: Ragged) -> None:
        used_bytes = self._ends[self._size]
        self._keys = _write_with_resize(
            self._keys, self._size, np.zeros((len(ids), 3), np.uint64)
        )
        self._ids = _write_with_resize(self._ids, used_bytes, ids.values.view(np.uint8))
        self._ends = _write_with_resize(
            self._ends, self._size, used_bytes + ids.offsets * ids.values.itemsize
        )
        self._size += len(ids)


class TextEncoder:
    """Encodes texts with a `tokenizers` file, using `add_special_tokens=False`, and appends `end_id` to each.

    Byte-level tokenizers split text at whitespace and between a letter and punctuation, so the tokenizer is called
    once per distinct segment between those boundaries. An all-letter segment is a single word and is passed directly
    to the tokenizer's model. If the probe text shows that a tokenizer splits differently, whole texts are encoded
    instead. Null texts are treated as empty.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._cache = WordCache()
        self._spellings = self._letter_spellings()
        probe = Ragged.of_bytes(pa.array([PROBE_TEXT]))
        per_word_ids = (
            WordCache()
            .encode(probe, _word_end_mask(probe.values), self._encode_words)
            .values.tolist()
        )
        self.splits_words = (
            per_word_ids
            == self._tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_bytes(texts)
        if not self.splits_words:
            return with_end_id(
                _to_ragged(map(self._encode_text, _decode_words(data.to_bytes()))),
                self.end_id,
            )
        return with_end_id(
            self._cache.encode(data, _word_end_mask(data.values), self._encode_words),
            self.end_id,
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        is_alpha = re.compile(f" ?[{letters}]+" if letters else "(?!)").fullmatch
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        return _to_ragged(
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_alpha(word)
                else self._encode_text(word)
            )
            for word in _decode_words(words)
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spellings(self) -> dict[int, str]:
        """Map a leading space and each letter to its pre-tokenized form, omitting letters that split or alter words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content.strip()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or any(
            not content or content.isalpha() for content in added_tokens
        ):
            return {}

        def pre_tokenize_char(prefix: str, character: str) -> str | None:
            text = f"{prefix}{character}a"
            (word, _), *rest = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return (
                None
                if rest or not (word.startswith(prefix) and word.endswith("a"))
                else word[len(prefix) : -1]
            )

        letters = {
            code: pre_tokenize_char("a", chr(code))
            for code in _ALPHABETS
            if chr(code).isalpha()
        }
        char_map = {code: mapped for code, mapped in letters.items() if mapped}
        return (
            {}
            if (space := pre_tokenize_char("", " ")) is None
            else char_map | {ord(" "): space}
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all bytes except the last that is true where a word is guaranteed to end."""
    is_visible = data > ord(" ")
    # In UTF-8, non-ASCII whitespace is C2 plus one continuation byte, or E1 to E3 plus two.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_punctuation = reduce(operator.or_, (data == mark for mark in b".,!?:;"))
    is_word_end = (is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_word_end[1:] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_word_end


def _to_cache_keys(words: Ragged) -> np.ndarray:
    """Pack each word's zero-padded bytes, followed by its length, into three 64-bit integers."""
    padded = np.append(words.values, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(words.values), f"V{_KEY_BYTES}", padded, strides=1)
    lengths = np.minimum(words.lengths, _KEY_BYTES)
    keys = windows[words.offsets[:-1]].view("<u8").reshape(-1, 3) & _KEY_MASKS.take(
        lengths, axis=0
    )
    keys[:, 2] |= lengths.view(np.uint64) << np.uint64(56)
    return keys


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at index `start` and return the array, reallocating it first if it is too small."""
    if start + len(values) > len(array):
        array, old_array = (
            np.zeros((2 * start + len(values), *array.shape[1:]), array.dtype),
            array,
        )
        array[:start] = old_array[:start]
    array[start : start + len(values)] = values
    return array


def _decode_words(words: pa.Array) -> list[str]:
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


def _to_ragged(id_lists: Iterable[list[int]]) -> Ragged:
    return Ragged.of_lists(pa.array(id_lists, pa.list_(pa.uint32())))
