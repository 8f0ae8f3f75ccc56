"""Split a text column into words directly on its UTF-8 bytes, without creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.llm.arrays import lengths_to_offsets, concat_ranges, mix64, segment_sums

# Lookup tables that flag which byte values count as word characters.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray, lead: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each prefixed with ``lead``, and return the bytes and offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lead, separator = (pa.scalar(part, pa.large_binary()) for part in (lead, b""))
    prefixed = pc.binary_join_element_wise(
        lead, texts.cast(pa.large_binary()), separator, null_handling="replace"
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Word offsets into a buffer of concatenated texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    Each text is prefixed with a space at ``data[origins[i]]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_byte_table: bytes = NOT_SPACE,
        lower: bool = False,
    ) -> "Words":
        """Split texts into maximal runs of bytes flagged in ``word_byte_table``. ``lower`` lowercases ASCII only."""
        data, origins = concat_text_bytes(texts, lead=b" ")
        data = (data.lower() if lower else data) + b" " * _CHUNK_BYTES
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, np.searchsorted(starts, origins), origins)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_bytes(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across processes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._chunks(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_tail_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = _CHUNK_BYTES * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_chunks = self._chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sums(
            mix64(tail_chunks ^ mix64(offsets)),
            lengths_to_offsets(n_tail_chunks),
            np.uint64,
        )
        return hashes

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        return sliding_windows[starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
