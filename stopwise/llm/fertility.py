"""Text quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so they give a cheap measure of how far a text
deviates from it. All-caps text, markup and noise split into short tokens; binary data and broken
encodings fall back to byte tokens; and lists, tables and repeated text use few distinct tokens.
Normal ranges depend on the script and language, so each has its own thresholds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor

from stopwise.llm.arrays import (
    find_equal_runs,
    find_duplicate_candidates,
    splitmix64,
    concat_ranges,
    segment_sums,
)
from stopwise.llm.frames import Batches, Columns, annotate_docs, ensure_min_parallelism
from stopwise.llm.vocabularies import (
    BYTE_LEVEL_PATTERN,
    WordCache,
    resolve_vocabulary_path,
)
from stopwise.llm.words import (
    TokenizedTexts,
    to_bytes_list,
    hash_ngrams,
    dictionary_encode_strings,
)


@dataclass(frozen=True)
class ProseThresholds:
    """Accepted metric ranges for prose in one script or language."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy_ratio: float


# Keyed by "script" or "script/language". Scripts with less vocabulary coverage have shorter
# tokens and more byte fallback.
PROSE_THRESHOLDS = {
    "latin": ProseThresholds(1.7, 6.5, 0.10, 0.80),
    "latin/en": ProseThresholds(1.8, 6.5, 0.10, 0.80),
    "latin/vi": ProseThresholds(1.3, 6.5, 0.30, 0.60),
    "cyrillic": ProseThresholds(1.4, 6.0, 0.15, 0.65),
    "greek": ProseThresholds(1.0, 5.0, 0.30, 0.50),
    "arabic": ProseThresholds(0.9, 5.0, 0.40, 0.45),
    "hebrew": ProseThresholds(0.8, 5.0, 0.50, 0.45),
    "devanagari": ProseThresholds(0.6, 5.0, 0.50, 0.45),
    "thai": ProseThresholds(0.6, 5.0, 0.50, 0.50),
    "hangul": ProseThresholds(0.6, 4.0, 0.70, 0.50),
    "han": ProseThresholds(0.6, 3.0, 0.70, 0.60),
    "kana": ProseThresholds(0.6, 4.0, 0.50, 0.60),
    "other": ProseThresholds(0.25, 6.5, 1.0, 0.30),
    "none": ProseThresholds(1.7, 6.5, 0.10, 0.80),
}

# Regex for the letters of each script. Words without letters get the script "none".
_SCRIPT_PATTERNS = {
    **{
        script: rf"\p{{{script}}}"
        for script in "latin cyrillic greek arabic hebrew devanagari thai hangul han".split()
    },
    "kana": r"[\p{hiragana}\p{katakana}]",
    "other": r"\p{L}",
}
_SCRIPTS = ("none", *_SCRIPT_PATTERNS)
_FIRST_LETTER_PATTERN = regex.compile(
    "|".join(f"({pattern})" for pattern in _SCRIPT_PATTERNS.values())
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
# The token entropy of prose saturates at that of a uniform distribution over this many tokens.
_SATURATION_TOKENS = 256
_MAX_SPAN_LENGTH = 10_000
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, n_pieces long, n_byte_pieces long, n_bpe_tokens long, token_entropy double"
)


def apply_quality_rules(
    docs: DataFrame,
    bands: Mapping[str, ProseThresholds] = PROSE_THRESHOLDS,
    piece_model: str | os.PathLike = "piece_bpe_32k.model",
    bpe_ranks: str | os.PathLike = "byte_bpe_multi_50k.tiktoken",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, a `kept` flag and a rejection `reason` to each document.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars` (code points
    in words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words` (words in a trigram that occurs more than once).
    `base_failed` flags fewer than `min_words` words, or over `max_repeat_percent` of them repeated.

    Each word is also tokenised with two vocabularies. `chars_per_token` uses whichever gives the
    text fewer tokens. `byte_share` and `token_entropy` (in bits) use the SentencePiece tokens, and
    `entropy_ratio` divides the latter by the expected entropy of prose of that length. A text is
    kept if it passes the base rules and is within the inclusive thresholds in `bands`. These are
    looked up by `script` and `lang` (if that column exists), then by script alone, then as "other".

    Null or empty texts get zero metrics and fail the base rules. Texts are never truncated.
    `script` is the script with the most characters, with ties broken by `PROSE_THRESHOLDS` order.
    Rows are evaluated independently, including duplicates, and the new columns overwrite any of the
    same name. No shuffle is needed, except to repartition input with fewer partitions than cores.
    """
    profiler = _TextProfiler.load(piece_model, bpe_ranks)
    num_tokens = greatest(least("n_pieces", "n_bpe_tokens"), lit(1))
    expected_entropy = -log2(1 / greatest("n_pieces", lit(2)) + 1 / _SATURATION_TOKENS)
    too_short = col("n_words") < min_words
    repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    metrics_df = annotate_docs(
        ensure_min_parallelism(docs), _measure, _METRICS_SCHEMA, gauge=profiler
    ).withColumns(
        {
            "chars_per_token": col("word_chars") / num_tokens,
            "byte_share": col("n_byte_pieces") / greatest("n_pieces", lit(1)),
            "entropy_ratio": col("token_entropy") / expected_entropy,
            "base_failed": too_short | repetitive,
        }
    )
    thresholds = _lookup_thresholds(
        bands, col("lang") if "lang" in docs.columns else lit(None)
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("byte_share") > thresholds.max_byte_share, "byte_fallback")
        .when(col("chars_per_token") < thresholds.min_chars_per_token, "short_tokens")
        .when(col("chars_per_token") > thresholds.max_chars_per_token, "long_tokens")
        .when(col("entropy_ratio") < thresholds.min_entropy_ratio, "low_entropy")
    )
    return metrics_df.withColumn("reason", reason).withColumn(
        "kept", col("reason").isNull()
    )


def _lookup_thresholds(
    bands: Mapping[str, ProseThresholds], language: Column
) -> Column:
    entries = []
    for key, thresholds in {"other": PROSE_THRESHOLDS["other"], **bands}.items():
        limits = (
            lit(float(value)).alias(field)
            for field, value in asdict(thresholds).items()
        )
        entries += [lit(key), struct(*limits)]
    threshold_map = create_map(*entries)
    lookup_keys = (
        concat("script", lit("/"), language.cast("string")),
        "script",
        lit("other"),
    )
    return coalesce(*(try_element_at(threshold_map, key) for key in lookup_keys))


@dataclass
class _TextProfiler:
    proto: bytes
    is_byte: np.ndarray
    ranks: dict[bytes, int]

    @classmethod
    def load(
        cls, piece_model: str | os.PathLike, bpe_ranks: str | os.PathLike
    ) -> _TextProfiler:
        proto = resolve_vocabulary_path(piece_model).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        lines = map(
            bytes.split, resolve_vocabulary_path(bpe_ranks).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(
            proto,
            np.array([processor.is_byte(i) for i in range(len(processor))]),
            ranks,
        )

    def measure(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts)
        doc_indices, num_docs = words.owners(), len(texts)
        word_ids, unique_words = dictionary_encode_strings(words.strings())
        features, offsets = self._memo(unique_words)
        char_counts, script_ids, bpe_counts = (
            features[offsets[:-1] + field][word_ids] for field in range(3)
        )
        piece_counts = (np.diff(offsets) - 3)[word_ids]
        piece_ids = features[concat_ranges(offsets[word_ids] + 3, piece_counts)]

        n_pieces = segment_sums(piece_counts, words.bounds)
        keys = np.sort(
            np.repeat(doc_indices * len(self.is_byte), piece_counts) + piece_ids
        )
        run_starts, counts = find_equal_runs(keys)
        run_docs, run_piece_ids = np.divmod(keys[run_starts], len(self.is_byte))
        probs = counts / n_pieces[run_docs]
        chars_by_script = np.bincount(
            doc_indices * len(_SCRIPTS) + script_ids,
            char_counts,
            num_docs * len(_SCRIPTS),
        )
        chars_by_script = chars_by_script.reshape(num_docs, -1)
        chars_by_script[:, 0] = 0

        raw_texts = to_bytes_list(texts)
        lines_by_doc = (
            [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
        )
        return {
            "n_words": words.counts(),
            "word_chars": segment_sums(char_counts, words.bounds),
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
            ],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
            "n_repeat_words": segment_sums(
                _in_repeated_ngram(words, word_ids), words.bounds
            ),
            "script": pa.array(_SCRIPTS).take(chars_by_script.argmax(axis=1)),
            "n_pieces": n_pieces,
            "n_byte_pieces": np.bincount(
                run_docs, counts * self.is_byte[run_piece_ids], num_docs
            ).astype(int),
            "n_bpe_tokens": segment_sums(bpe_counts, words.bounds),
            "token_entropy": np.bincount(
                run_docs, probs * np.log2(1 / probs), num_docs
            ).astype(float),
        }

    @cached_property
    def _memo(self) -> WordCache:
        """Cache of per-word features: character count, script id, BPE token count and piece ids."""
        processor = SentencePieceProcessor(model_proto=self.proto, num_threads=1)
        encode = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        ).encode_ordinary

        def count_bpe_tokens(text: str) -> int:
            """Count BPE tokens, halving very long words first as tiktoken's regex fails on them."""
            if len(text) <= _MAX_SPAN_LENGTH:
                return len(encode(text))
            return count_bpe_tokens(text[: len(text) // 2]) + count_bpe_tokens(
                text[len(text) // 2 :]
            )

        def extract_features(words: list[str]) -> Iterator[list[int]]:
            for word, piece_ids in zip(words, processor.encode(words)):
                first_letter = _FIRST_LETTER_PATTERN.search(word)
                yield [
                    len(word),
                    first_letter.lastindex if first_letter else 0,
                    count_bpe_tokens(f" {word}"),
                    *piece_ids,
                ]

        return WordCache(extract_features)


def _in_repeated_ngram(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram that occurs more than once in the same text."""
    starts, doc_indices = words.windows(_REPEAT_NGRAM_SIZE)
    hashes = hash_ngrams(word_ids.astype(np.uint64), _REPEAT_NGRAM_SIZE)[starts]
    candidates = find_duplicate_candidates(
        hashes + splitmix64(np.arange(len(words.bounds)))[doc_indices]
    )
    ngram_positions = starts[candidates] + np.arange(_REPEAT_NGRAM_SIZE)[:, None]
    keys = np.vstack([word_ids[ngram_positions], doc_indices[candidates]])
    order = np.lexsort(keys)
    _, counts = find_equal_runs(*keys[:, order])
    is_repeated = np.zeros(len(word_ids), dtype=bool)
    is_repeated[ngram_positions[:, order[np.repeat(counts > 1, counts)]]] = True
    return is_repeated


def _measure(chunks: Batches, gauge: _TextProfiler) -> Iterator[Columns]:
    return (gauge.measure(chunk["text"]) for chunk in chunks)
