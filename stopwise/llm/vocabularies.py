"""Loading of public tokenizers, with caching and fast paths that reproduce their exact output."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from stopwise.llm.arrays import lengths_to_offsets
from stopwise.llm.words import to_bytes_list, decode_utf8

# Pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_ENTRY_BYTES = 150
_WORD_BATCH_SIZE = 2048
_MAX_FAST_PATH_LENGTH = 500_000
# UTF-8 bytes of all characters below U+0200, whose classes are stable across Unicode versions.
_PLAIN_BYTES = bytes(range(0xC8))


def resolve_vocabulary_path(name: str | os.PathLike) -> Path:
    """Resolve a bare file name against `TOKENIZER_DIR`. Any other path is used as is."""
    return (
        Path(name)
        if os.path.dirname(name)
        else Path(os.environ["TOKENIZER_DIR"]) / name
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to a single token, verified by tokenizing each candidate.

    Vocabulary membership is not enough: a higher-priority merge can make an entry unreachable.
    """
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    candidates = (
        token.removesuffix(suffix) for token in vocab if token.endswith(suffix)
    )
    return frozenset(text for text in candidates if len(model.tokenize(text)) == 1)


class WordCache:
    """Caches the integers that `compute` returns for each word, using up to about `limit` bytes."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[Sequence[int]]],
        limit: int = 96 << 20,
    ):
        self._compute, self._limit = compute, limit
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for the given words, and the offsets of each word's values."""
        if self._size > self._limit:
            self._known, self._size = {}, 0
        words = to_bytes_list(distinct)
        results = list(map(self._known.get, words))
        cache_misses = [i for i, values in enumerate(results) if values is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            for i, values in zip(
                indices, self._compute([decode_utf8(words[j]) for j in indices])
            ):
                self._known[words[i]] = results[i] = array("i", values).tobytes()
                self._size += _CACHE_ENTRY_BYTES + len(words[i]) + len(results[i])
        sizes = np.fromiter(map(len, results), np.int64, len(results))
        return np.frombuffer(b"".join(results), np.int32), lengths_to_offsets(
            sizes // 4
        )


@dataclass
class Encoder:
    """Encodes text with a `tokenizers` file, without adding special tokens, truncating or padding.

    For a plain byte-level BPE vocabulary, tiktoken produces the same ids over ten times faster. This
    requires that ids follow merge order and that every entry encodes to a single token, both of which
    are checked on load. Other vocabularies fall back to `tokenizers`, as do texts with recently added
    Unicode characters that the two libraries might classify differently.
    """

    definition: str
    size: int
    ranks: dict[bytes, int] | None
    specials: dict[str, int]

    @classmethod
    def load(cls, name: str | os.PathLike) -> Encoder:
        tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        config = json.loads(definition)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        return cls(
            definition, vocab_size, _byte_ranks(tokenizer, config), special_tokens
        )

    def __call__(self, data: bytes) -> np.ndarray:
        text = decode_utf8(data)
        if self.ranks and len(text) <= _MAX_FAST_PATH_LENGTH:
            if not data.translate(None, _PLAIN_BYTES) or all(
                map(_has_stable_unicode_category, set(text))
            ):
                return self._fast.encode_to_numpy(text, allowed_special="all")
        encoded = self._library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, dtype=np.uint32)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.specials,
        )


def _has_stable_unicode_category(character: str) -> bool:
    """Check that Unicode 3.2 and the current version agree on letter, number, separator or other."""
    old = unicodedata.ucd_3_2_0.category(character)
    new = unicodedata.category(character)
    return new != "Cn" and (old[0] == new[0] or not {old[0], new[0]} & set("LNZ"))


def _byte_ranks(tokenizer: Tokenizer, config: dict) -> dict[bytes, int] | None:
    """Return tiktoken merge ranks (token bytes to id), or None if they might tokenize differently."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added_tokens = config["added_tokens"]
    added_texts = sorted(token["content"] for token in added_tokens)
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(
            pre_tokenizer.get(name) != value
            for name, value in expected_pre_tokenizer.items()
        )
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or any(longer.startswith(shorter) for shorter, longer in pairwise(added_texts))
    ):
        return None

    # Printable non-space bytes map to themselves; the rest map to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 256)
    )
    merged_tokens = [left + right for left, right in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    vocab = model["vocab"]
    ids_in_merge_order = all(vocab[a] < vocab[b] for a, b in pairwise(merged_tokens))
    if not ids_in_merge_order or not find_whole_tokens(tokenizer).issuperset(tokens):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }
