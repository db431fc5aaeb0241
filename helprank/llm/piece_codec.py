"""SentencePiece BPE encoding and decoding with vectorized merge rounds.

The distinct words of a batch are flattened into one symbol array. Each round finds the best-ranked pair in every
word, merges its leftmost occurrence in all words at once, and compacts the array. Words with no mergeable pair are
removed from the array, and rounds repeat until it is empty. The sentencepiece library is only used to load and
validate the model.
"""

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from helprank.llm.batches import Ragged, apply_sliced, find_sorted_keys, run_starts
from helprank.llm.tokens import ID_TYPE, PROBE_TEXT, WordCache, with_end_id

SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Each round merges one pair per word, so a word of n symbols costs O(n^2). Words above this length use a heap.
MAX_VECTORIZED_WORD_LENGTH = 1024
# Sentinel bytes that never occur in valid UTF-8. The first marks a control token inside a multi-byte character.
_BARRIER, _INVALID = b"\xff", b"\xfe"


class MergeTable:
    """BPE merge rules, mapping symbol pairs to vocabulary pieces.

    A symbol is a piece id, or `id_count` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, pieces: dict[str, int], scores: list[float]):
        self.id_count = len(scores)
        characters = sorted(
            (ord(piece), piece_id)
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        )
        self._characters, self._character_ids = np.array(characters).T
        symbols = {
            character: self.id_count + ord(character)
            for piece in pieces
            for character in piece
        } | pieces
        merges = sorted(
            (symbols[piece[:split]] << 32 | symbols[piece[split:]], piece_id)
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        self._pairs, self._merged = np.array(merges).T.copy()
        self._rank_of_id = np.unique(-np.array(scores), return_inverse=True)[1]

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        symbols = code_points.astype(np.int64) + self.id_count
        found, indices = find_sorted_keys(self._characters, code_points)
        symbols[found] = self._character_ids[indices]
        return symbols

    def merge(self, words: Ragged) -> Ragged:
        """Apply all BPE merges to each word and return the resulting symbols."""
        symbols, word_ids = words.values, words.owners
        is_long = words.lengths > MAX_VECTORIZED_WORD_LENGTH
        results = self._merge_in_rounds(
            symbols[~is_long[word_ids]], word_ids[~is_long[word_ids]]
        )
        if is_long.any():
            ranks_and_ids = zip(
                self._rank_of_id[self._merged].tolist(), self._merged.tolist()
            )
            merges = dict(zip(self._pairs.tolist(), ranks_and_ids))
            for word_id in np.flatnonzero(is_long):
                merged = _merge_by_heap(
                    symbols[
                        words.offsets[word_id] : words.offsets[word_id + 1]
                    ].tolist(),
                    merges,
                )
                results.append((np.array(merged), np.full(len(merged), word_id)))
        symbols, word_ids = map(np.concatenate, zip(*results))
        return Ragged.of_lengths(
            symbols[np.argsort(word_ids, kind="stable")],
            np.bincount(word_ids, minlength=len(words)),
        )

    def _merge_in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized merge rounds and return (symbols, word_ids) for the words completed in each round."""
        results = []
        ranks, merged = self._pairs_at(np.arange(len(symbols)), symbols, word_ids)
        while len(symbols):
            starts = run_starts(word_ids)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = best_ranks != NO_PAIR
            results.append((symbols[~is_active], word_ids[~is_active]))

            candidates = np.flatnonzero(is_active & (ranks == best_ranks))
            leftmost = candidates[run_starts(word_ids[candidates])]
            symbols[leftmost] = merged[leftmost]
            is_active[leftmost + 1] = False

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            merged = merged[active]
            merge_indices = np.searchsorted(active, leftmost)
            stale_indices = np.concatenate(
                [merge_indices[merge_indices > 0] - 1, merge_indices]
            )
            ranks[stale_indices], merged[stale_indices] = self._pairs_at(
                stale_indices, symbols, word_ids
            )
        return results

    def _pairs_at(
        self, left: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and merged id of the pair starting at each `left` index, within the same word."""
        right = np.minimum(left + 1, len(symbols) - 1)
        same_word = (right > left) & (word_ids[left] == word_ids[right])
        found, rows = find_sorted_keys(
            self._pairs, np.where(same_word, symbols[left] << 32 | symbols[right], -1)
        )
        ranks = np.full(len(left), NO_PAIR, np.int32)
        merged = np.zeros(len(left), np.int32)
        ranks[found], merged[found] = (
            self._rank_of_id[self._merged[rows]],
            self._merged[rows],
        )
        return ranks, merged


def _merge_by_heap(symbols: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Apply BPE merges to one very long word in O(n log n), in the same order as the vectorized path."""
    tombstone, end = -1, len(symbols)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))
    heap = []

    def push_pair(left: int) -> None:
        if (
            left >= 0
            and next_index[left] < end
            and (pair := symbols[left] << 32 | symbols[next_index[left]]) in merges
        ):
            heapq.heappush(heap, (merges[pair][0], left, next_index[left], pair))

    for index in range(end):
        push_pair(index)
    while heap:
        _, left, right, pair = heapq.heappop(heap)
        if symbols[left] << 32 | symbols[right] == pair:
            symbols[left], symbols[right] = merges[pair][1], tombstone
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_pair(prev_index[left])
            push_pair(left)
    return [symbol for symbol in symbols if symbol != tombstone]


class PieceCodec:
    """Encodes and decodes columns exactly as the sentencepiece library does, without sampling.

    The model must be BPE with byte fallback, no normalization rules and a dummy space prefix; other models are
    rejected. Results are column expressions, so they leave other columns unchanged and require no shuffle.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], ID_TYPE
        )
        self._is_control = np.array([model.is_control(i) for i in ids])
        normal_ids = (
            i
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        pieces = {model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids}
        self._table = MergeTable(pieces, [model.get_score(i) for i in ids])
        self._cache = WordCache()

        id_to_bytes = {i: piece.encode() for piece, i in pieces.items()}
        self._never_adjacent = np.ones(1 << 16, bool)
        self._never_adjacent[
            [
                a << 8 | b
                for piece in id_to_bytes.values()
                for a, b in zip(piece, piece[1:])
            ]
        ] = False
        first_token_bytes = {
            i: piece.removeprefix(b" ") for i, piece in id_to_bytes.items()
        }
        id_to_bytes |= {
            int(i): bytes([byte]).replace(_BARRIER, _INVALID)
            for byte, i in enumerate(self._byte_ids)
        }
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        # Decode table layout: each token's bytes, then each token's bytes at the start of a text, then _BARRIER.
        tables = id_to_bytes, id_to_bytes | first_token_bytes
        self._spellings = pa.array(
            [table.get(i, b"") for table in tables for i in ids] + [_BARRIER],
            pa.large_binary(),
        )

        if self.encode_batch(pa.array([PROBE_TEXT]))[0].as_py() != model.encode(
            PROBE_TEXT, add_eos=True
        ):
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and without normalization"
            )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids followed by EOS. A null or empty text yields only the EOS token."""
        return apply_sliced(self, PieceCodec.encode_batch, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode each list of token ids to text. A null or empty list yields an empty string.

        Each invalid UTF-8 byte is replaced with U+FFFD. Null and out-of-vocabulary ids are skipped.
        """
        return apply_sliced(self, PieceCodec.decode_batch, ids, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of the token `ids` and the `decoded` text."""
        return apply_sliced(
            self,
            PieceCodec._round_trip,
            text,
            "struct<ids: array<int>, decoded: string>",
        )

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_batch(ids)], ["ids", "decoded"]
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        utf8 = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = utf8.lengths > 0
        data = np.insert(utf8.values, utf8.offsets[:-1][non_empty], ord(" "))
        # Two characters can never merge if no piece contains the byte pair at their boundary, so split words there.
        boundaries = self._never_adjacent[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & (data[1:] & 0xC0 != 0x80)
        ids = self._cache.encode(
            Ragged.of_lengths(data, utf8.lengths + non_empty),
            boundaries,
            self._encode_words,
        )
        ids = with_end_id(ids, self.end_id)
        return Ragged(ids.values.view(np.int32), ids.offsets).to_lists()

    def _encode_words(self, words: pa.Array) -> Ragged:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        symbols = self._table.symbols(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        )
        merged = self._table.merge(
            Ragged.of_lengths(symbols, np.fromiter(map(len, strings), np.int64))
        )
        return self._with_byte_fallback(merged)

    def _with_byte_fallback(self, words: Ragged) -> Ragged:
        """Replace each out-of-vocabulary character with the token ids of its UTF-8 bytes."""
        code_points = words.values - self._table.id_count
        is_unknown = code_points >= 0
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = Ragged.of_lengths(np.repeat(words.values, widths).astype(ID_TYPE), widths)
        fallback_bytes = (
            code_points[is_unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids.values[np.repeat(is_unknown, widths)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return Ragged(ids.values, ids.offsets[words.offsets])

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(id_lists)
        in_range = (ids.values >= 0) & (ids.values < self._table.id_count)
        lookup_ids = np.where(in_range, ids.values, self.end_id).astype(np.int32)
        is_control = self._is_control[lookup_ids]
        controls = np.flatnonzero(is_control[:-1])
        lookup_ids[
            controls[np.isin(lookup_ids[controls + 1], self._byte_ids[0x80:0xC0])]
        ] = (len(self._spellings) - 1)
        non_controls = np.append(np.flatnonzero(~is_control), len(lookup_ids))
        first_token_indices = non_controls[
            np.searchsorted(non_controls, ids.offsets[:-1])
        ]
        lookup_ids[
            first_token_indices[first_token_indices < ids.offsets[1:]]
        ] += self._table.id_count
        token_bytes = Ragged.of_bytes(self._spellings.take(lookup_ids))
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_bytes()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape").replace("\udcff", "")
                for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
            )
