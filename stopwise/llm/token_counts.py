"""Exact token counting with as few BPE merges as possible.

Before the job starts, each vocabulary entry is encoded on its own to verify which strings produce a
single token. A pre-token in that set counts as one token and skips merging. Only the remaining
pre-tokens go through the model, and each task caches the result per distinct word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stopwise.llm.arrays import segment_sums
from stopwise.llm.frames import Batches, Columns, annotate_docs, ensure_min_parallelism
from stopwise.llm.vocabularies import (
    WordCache,
    resolve_vocabulary_path,
    find_whole_tokens,
)
from stopwise.llm.words import (
    from_byte_buffer,
    dictionary_encode_strings,
    to_byte_buffer,
)

_COUNTS_SCHEMA = "n_bytes long, n_tokens long, n_whole_tokens long"
_MERGE_CACHE_SIZE = 1 << 17
# Whitespace, case and combining-mark edge cases to check that words are tokenized independently.
_PROBE_TEXT = (
    "It's  a Probe:\n\n 12 345 \t cafe\u0301 \u0301e \u00a0 NEW york , 'll x\r\n end "
)


def count_tokens(
    docs: DataFrame, tokenizer: str | os.PathLike = "word_bpe_49k.json"
) -> DataFrame:
    """Add the columns `n_bytes`, `n_tokens` and `n_whole_tokens` (tokens that needed no merge).

    Counts match the `tokenizers` library for this file, without BOS or EOS tokens, truncation or
    padding. A special token inside a text counts as one token. The tokenizer must process words
    independently, as those with a pre-tokenizer do; one that fails this check on a probe text raises
    `ValueError`.

    Null text is treated as empty and gets zero counts. Texts are never truncated. Rows are counted
    independently, without deduplication, and the new columns overwrite any with the same name. No
    shuffle is required.
    """
    return annotate_docs(
        ensure_min_parallelism(docs),
        _count,
        _COUNTS_SCHEMA,
        counter=_TokenCounter.load(tokenizer),
    )


@dataclass
class _TokenCounter:
    tokenizer: Tokenizer
    whole: frozenset[str]
    specials: re.Pattern

    @classmethod
    def load(cls, name: str | os.PathLike) -> _TokenCounter:
        tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_patterns = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        init_args = (
            tokenizer,
            find_whole_tokens(tokenizer),
            re.compile("|".join(special_patterns) or "(?!)"),
        )

        probe = _PROBE_TEXT + "".join(
            f"a{text}b {text}  {text.upper()}" for text in added_tokens
        )
        expected = len(tokenizer.encode(probe, add_special_tokens=False))
        if cls(*init_args).count(pa.array([probe]))["n_tokens"][0] != expected:
            raise ValueError(f"{name} does not tokenize words independently")
        return cls(*init_args)

    def count(self, texts: pa.Array) -> Columns:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = np.flatnonzero(_mark_word_boundaries(data, text_offsets))
        word_ids, distinct_words = dictionary_encode_strings(
            from_byte_buffer(data, word_offsets)
        )
        counts = self._memo(distinct_words)[0].reshape(-1, 2)
        num_whole, num_merged = (
            segment_sums(column[word_ids], np.searchsorted(word_offsets, text_offsets))
            for column in counts.T
        )
        return {
            "n_bytes": np.diff(text_offsets),
            "n_tokens": num_whole + num_merged,
            "n_whole_tokens": num_whole,
        }

    @cached_property
    def _memo(self) -> WordCache:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer is not None else str
        pre_tokenize = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer is not None
            else lambda text: [(text, None)]
        )
        tokenize = self.tokenizer.model.tokenize
        whole_tokens = self.whole
        count_merged = lru_cache(_MERGE_CACHE_SIZE)(
            lambda pre_token: len(tokenize(pre_token))
        )

        def count_word_tokens(word: str) -> tuple[int, int]:
            segments = self.specials.split(word)
            num_whole, num_merged = len(segments) - 1, 0
            for segment in segments:
                for pre_token, _ in pre_tokenize(normalize(segment)):
                    if pre_token in whole_tokens:
                        num_whole += 1
                    else:
                        num_merged += count_merged(pre_token)
            return num_whole, num_merged

        return WordCache(lambda words: map(count_word_tokens, words))


def _mark_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of text boundaries and of spaces or newlines that follow a visible character.

    This keeps a run of whitespace attached to the next word. No boundary is marked where the
    preceding character might be non-ASCII whitespace, since skipping a boundary is always safe.
    """
    positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[positions[(prev1 > ord(" ")) & ~maybe_unicode_space]] = is_boundary[
        text_offsets
    ] = True
    return is_boundary


def _count(chunks: Batches, counter: _TokenCounter) -> Iterator[Columns]:
    return (counter.count(chunk["text"]) for chunk in chunks)
