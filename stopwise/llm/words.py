"""Vectorized word tokenization for batches of texts, using offsets into their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stopwise.llm.arrays import (
    slice_by_size,
    splitmix64,
    lengths_to_segment_ids,
    concat_ranges,
)

ASCII_WHITESPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 3 << 20
# Per-row overhead added to the text size, which also caps the number of rows in a chunk.
_ROW_BYTES = 1536
_SHORT_WORD_BYTES = 32
_NGRAM_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by `text` size to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for offset, length in slice_by_size(sizes + _ROW_BYTES, _CHUNK_BYTES):
            yield batch.slice(offset, length)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Nulls are treated as empty."""
    return (
        strings.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_utf8(data: bytes) -> str:
    return data.decode(errors="replace")


def normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Collapse each run of ASCII whitespace between words into a single space."""
    data, offsets = to_byte_buffer(texts)
    translation_table = bytes.maketrans(ASCII_WHITESPACE, b" " * len(ASCII_WHITESPACE))
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    return from_byte_buffer(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )


def dictionary_encode_strings(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each string's dictionary index, and the dictionary of distinct strings."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` hashes. The result is indexed by window start."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.full(num_ngrams, ngram_size, dtype=np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return splitmix64(ngram_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains the words `bounds[t]:bounds[t + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = ASCII_WHITESPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Split texts on the ASCII `separators`, first lowercasing A to Z if `lower` is set."""
        raw_bytes, text_offsets = to_byte_buffer(texts)
        data = raw_bytes.tobytes().lower() if lower else raw_bytes.tobytes()
        lookup_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(lookup_table), bool)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `size`-word sliding window in a text."""
        counts = np.maximum(self.counts() - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_segment_ids(counts)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = from_byte_buffer(np.frombuffer(self.data, np.uint8), offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def excerpts(self, start_indices: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the text spanning `counts` words from each word index in `start_indices`."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        data = self.data
        return pa.array([data[start:end] for start, end in spans], pa.large_binary())

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word.

        Hashing is vectorized across words, eight bytes at a time. Only the rare long words are
        hashed individually.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        masks = np.array([256**size - 1 for size in range(9)], dtype=np.uint64)
        sizes = self.ends - self.starts
        hashes = sizes.view(np.uint64) * _NGRAM_HASH_MULTIPLIER
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            mask = masks.take(sizes[remaining] - offset, mode="clip")
            hashes[remaining] = splitmix64(
                hashes[remaining] ^ uint64_view[self.starts[remaining] + offset] & mask
            )
            remaining = np.flatnonzero(sizes > offset + 8)
        long_word_hashes = map(
            xxhash.xxh3_64_intdigest, to_bytes_list(self.excerpts(remaining, 1))
        )
        hashes[remaining] = np.fromiter(long_word_hashes, np.uint64)
        return hashes
