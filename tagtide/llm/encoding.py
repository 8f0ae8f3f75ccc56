"""Tokenization with the tokenizers library, caching the token ids of each distinct piece of text.

A byte-level tokenizer never merges tokens across the boundaries of its GPT-2 pre-tokenizer regex. Texts are split
only at positions that are such boundaries in any context, so concatenating the ids of the pieces gives exactly the
ids of the full text. With any other tokenizer, each text is a single piece.
"""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagtide.llm.arrays import lengths_to_offsets, slices_by_size, concat_ranges
from tagtide.llm.words import split_bytes, concat_text_bytes

_BLANK = 1
_LINE = 2
_SOLID = 4
_LETTER = 8
_STOP = 16
_BYTES_BY_CLASS = {
    _BLANK: string.whitespace.encode(),
    _LINE: string.whitespace.replace(" ", "").encode(),
    # UTF-8 lead bytes of characters that cannot be whitespace. Non-ASCII whitespace starts with C2 or E1 to E3.
    _SOLID: bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,",
}
_BYTE_CLASS_TABLE = bytes(
    sum(flag for flag, members in _BYTES_BY_CLASS.items() if byte in members)
    for byte in range(256)
)

# Limit the cache to about 100 MB. Pieces beyond either limit are not cached and are re-encoded each time.
_MAX_REMEMBERED = 690_000
_MAX_REMEMBERED_BYTES = 32
_ENCODE_BATCH_SIZE = 2**13


class Encoder:
    """Encodes text columns with a tokenizer loaded from a JSON definition, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _uses_gpt2_pretokenizer(json.loads(definition))
        self._type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = concat_text_bytes(texts)
        split_points = (
            _find_safe_split_points(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        pieces = split_bytes(data, split_points).dictionary_encode()
        ids, id_offsets = self._ids_of(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        piece_indices = pieces.indices.to_numpy()
        lengths = np.diff(id_offsets)[piece_indices]
        return (
            ids[concat_ranges(id_offsets[piece_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )

    def _ids_of(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        packed_ids = list(map(self._remembered.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for batch_slice in slices_by_size(
            np.array([len(pieces[i]) for i in cache_misses]), _ENCODE_BATCH_SIZE
        ):
            indices = cache_misses[batch_slice]
            for i, ids in zip(
                indices, self._encoded([pieces[i].decode() for i in indices])
            ):
                packed_ids[i] = ids
                if (
                    len(self._remembered) < _MAX_REMEMBERED
                    and len(pieces[i]) <= _MAX_REMEMBERED_BYTES
                ):
                    self._remembered[pieces[i]] = ids
        lengths = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // self._type.itemsize
        )
        return np.frombuffer(b"".join(packed_ids), self._type), lengths_to_offsets(
            lengths
        )

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, self._type).tobytes()
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
            * self._type.itemsize
        ).tolist()
        return [
            packed_ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the encoder shared by all tasks on a worker, so that later tasks reuse its cache."""
    return Encoder(definition)


def _uses_gpt2_pretokenizer(definition: dict) -> bool:
    def may_cross_split_point(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_context_sensitive or not set(token["content"]).isdisjoint(
            f"{string.whitespace}.,"
        )

    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition.get("normalizer")
            or definition["model"].get("dropout")
        )
        and not any(map(may_cross_split_point, definition.get("added_tokens", [])))
    )


def _find_safe_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where splitting does not change the tokenization.

    Splits fall at text boundaries, before the last whitespace character preceding a word (and also after it,
    unless it is a space), and between a letter and a following period or comma.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)

    def match_adjacent(left_class: int, right_class: int) -> np.ndarray:
        return (byte_classes[:-1] & left_class != 0) & (
            byte_classes[1:] & right_class != 0
        )

    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = match_adjacent(_BLANK, _SOLID)
    # Don't pair the trailing whitespace of one text with the first word of the next.
    is_split_point[text_offsets[text_offsets > 0] - 1] = False
    is_split_point[1:-1] |= match_adjacent(_LINE, _SOLID) | match_adjacent(
        _LETTER, _STOP
    )
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
