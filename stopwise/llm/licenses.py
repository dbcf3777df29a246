"""License detection using a positional inverted index of rare words.

A first pass computes the document frequency of each word in the license templates. Each template is
then indexed by the positions of its rarest words only. It indexes two more words than its maximum
edit distance, so at least two remain intact in any match. Where two postings of a template imply a
consistent start position in a text, that window is verified by edit distance and must contain the
template's key phrases. Word frequencies therefore affect performance only, never recall.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from stopwise.llm.arrays import (
    find_equal_runs,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    annotate_docs,
    map_columns,
    ensure_min_parallelism,
)
from stopwise.llm.license_templates import TEMPLATES, Template
from stopwise.llm.words import TokenizedTexts, split_batches_by_text_size

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CANDIDATE_BATCH_SIZE = 4096
_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<"
    "template: string, label: string, start: long, score: double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Annotate each document with the license names and notices found in its text.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Adds:

    - `n_words`: the word count.
    - `matches`: the matches ordered by position, each with its `template`, `label`, zero-based
      `start` word offset and `score` (one minus the edit distance divided by the template length).
      For a fuzzy match, `start` may be off by up to the template's maximum edit distance.
    - `labels`: the distinct labels, sorted and comma-separated.
    - `score`: the highest match score, or 0 if there are no matches.

    Null or empty text has no words and no matches. Text is never truncated, and matches at the same
    position follow template order. Rows are scanned independently without deduplication, and
    existing columns with the same names are overwritten. Text is not shuffled.
    """
    docs = ensure_min_parallelism(docs)
    vocabulary = pc.unique(
        _tokenize([template.text for template in templates]).strings()
    )
    index = _InvertedIndex.build(
        templates, vocabulary, _document_frequencies(docs, vocabulary)
    )
    return annotate_docs(docs, _scan, _MATCHES_SCHEMA, index=index).withColumns(
        {
            "labels": array_join(array_sort(array_distinct("matches.label")), ","),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )


def _tokenize(texts: pa.Array | Sequence[str]) -> TokenizedTexts:
    text_array = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    return TokenizedTexts.of(text_array, _SEPARATORS, lower=True)


def _lookup_word_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return the vocabulary index of each word, or -1 if it is out of vocabulary."""
    return pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()


def _document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the number of documents that contain each vocabulary word."""
    texts = docs.select(col("text").cast("string"))
    partial_counts = map_columns(
        texts, _count_holders, "word int, texts long", vocabulary=vocabulary
    )
    frequencies = np.zeros(len(vocabulary), dtype=np.int64)
    for word_id, doc_count in partial_counts.groupBy("word").sum("texts").collect():
        frequencies[word_id] = doc_count
    return frequencies


def _count_holders(batches: Batches, vocabulary: pa.Array) -> Iterator[Columns]:
    counts = np.zeros(len(vocabulary), dtype=np.int64)
    for chunk in split_batches_by_text_size(batches):
        words = _tokenize(chunk["text"])
        contains_word = np.zeros((len(chunk), len(vocabulary) + 1), dtype=bool)
        contains_word[words.owners(), _lookup_word_ids(words, vocabulary)] = True
        counts += contains_word[:, :-1].sum(axis=0)
    yield {"word": np.arange(len(vocabulary)), "texts": counts}


@dataclass(frozen=True)
class _Pattern:
    """A template with its words and key phrases encoded as vocabulary ids."""

    template: Template
    words: np.ndarray
    key_phrases: list[np.ndarray]

    def align(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset of the best substring match in each window."""
        offsets = np.arange(windows.shape[1] + 1)
        costs = np.zeros((len(windows), len(offsets)), dtype=np.int64)
        for word_id in self.words:
            substitution_costs = costs[:, :-1] + (windows != word_id)
            costs += 1
            np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
            costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
        return costs.min(axis=1), costs.argmin(axis=1)

    def verify(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the match score and start offset for each window.

        The score is 0 if the maximum edit distance is exceeded or a key phrase is missing.
        """
        distances, ends = self.align(windows)
        is_match = distances <= self.template.edits
        for phrase in self.key_phrases:
            ngrams = sliding_window_view(windows, len(phrase), axis=1)
            is_match &= (ngrams == phrase).all(axis=2).any(axis=1)
        return is_match * (1 - distances / len(self.words)), ends - len(self.words)


@dataclass(frozen=True)
class _InvertedIndex:
    """A positional index of the rarest words in each template.

    `postings[bounds[w]:bounds[w + 1]]` holds the (pattern id, position) pairs for word id `w`.
    """

    vocabulary: pa.Array
    patterns: list[_Pattern]
    postings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        frequencies: np.ndarray,
    ) -> _InvertedIndex:
        patterns, postings = [], []
        for pattern_id, template in enumerate(templates):
            texts = (template.text, *template.key_phrases)
            word_ids, *phrases = (
                _lookup_word_ids(_tokenize([text]), vocabulary) for text in texts
            )
            if len(word_ids) < template.edits + 2:
                raise ValueError(
                    f"{template.name} needs two more words than it allows edits"
                )
            if not all(
                len(phrase) and phrase.tobytes() in word_ids.tobytes()
                for phrase in phrases
            ):
                raise ValueError(f"{template.name} does not hold all its key phrases")
            patterns.append(_Pattern(template, word_ids, phrases))
            rare_positions = np.argsort(frequencies[word_ids], kind="stable")[
                : template.edits + 2
            ]
            postings += (
                (word_ids[position], pattern_id, position)
                for position in rare_positions
            )
        sorted_postings = np.array(sorted(postings), dtype=np.int64).reshape(-1, 3)
        bounds = np.searchsorted(sorted_postings[:, 0], np.arange(len(vocabulary) + 1))
        return cls(vocabulary, patterns, sorted_postings[:, 1:], bounds)

    def candidates(self, words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (pattern, text, start) triples supported by two postings."""
        posting_counts = np.append(np.diff(self.bounds), 0)[word_ids]
        hits = np.flatnonzero(posting_counts)
        pattern_ids, pattern_positions = self.postings[
            concat_ranges(self.bounds[word_ids[hits]], posting_counts[hits])
        ].T
        hit_positions = np.repeat(hits, posting_counts[hits])
        text_ids = np.searchsorted(words.bounds, hit_positions, side="right") - 1
        votes = np.stack([pattern_ids, text_ids, hit_positions - pattern_positions])
        votes = votes[:, np.lexsort(votes[::-1])]
        max_edits = np.array(
            [pattern.template.edits for pattern in self.patterns], dtype=np.int64
        )
        deltas = np.diff(votes)
        votes = votes[:, :-1][
            :, ~deltas[:2].any(axis=0) & (deltas[2] <= max_edits[votes[0, :-1]])
        ]
        return votes[:, find_equal_runs(*votes)[0]]

    def matches(self, words: TokenizedTexts) -> pa.Array:
        word_ids = _lookup_word_ids(words, self.vocabulary)
        pattern_ids, text_ids, starts = self.candidates(words, word_ids)
        scores = np.zeros(len(starts))
        merge_distances = np.zeros(len(starts), dtype=np.int64)
        batch_ids = np.arange(len(starts)) // _CANDIDATE_BATCH_SIZE
        for run_start, run_length in zip(*find_equal_runs(pattern_ids, batch_ids)):
            pattern = self.patterns[pattern_ids[run_start]]
            batch = slice(run_start, run_start + run_length)
            max_edits = pattern.template.edits
            positions = starts[batch, None] + np.arange(
                -max_edits, len(pattern.words) + max_edits
            )
            text_starts = words.bounds[text_ids[batch], None]
            text_ends = words.bounds[text_ids[batch] + 1, None]
            in_bounds = (positions >= text_starts) & (positions < text_ends)
            windows = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
            scores[batch], offsets = pattern.verify(windows)
            starts[batch], merge_distances[batch] = (
                positions[:, 0] + offsets,
                2 * max_edits,
            )

        # Deduplicate: with fuzzy matching, nearby start positions can match the same notice.
        matched = np.flatnonzero(scores)
        matched = matched[
            np.lexsort([starts[matched], text_ids[matched], pattern_ids[matched]])
        ]
        deltas = np.diff(
            [pattern_ids[matched], text_ids[matched], starts[matched]], prepend=-1
        )
        notice_ids = np.cumsum(
            deltas[:2].any(axis=0) | (deltas[2] > merge_distances[matched])
        )
        matched = matched[np.lexsort([-scores[matched], notice_ids])][
            find_equal_runs(notice_ids)[0]
        ]
        matched = matched[np.lexsort([starts[matched], text_ids[matched]])]
        pattern_ids, text_ids, starts = (
            pattern_ids[matched],
            text_ids[matched],
            starts[matched],
        )
        templates = [self.patterns[pattern_id].template for pattern_id in pattern_ids]
        match_structs = to_struct_array(
            template=pa.array([template.name for template in templates], pa.string()),
            label=pa.array([template.label for template in templates], pa.string()),
            start=np.maximum(starts - words.bounds[text_ids], 0),
            score=scores[matched],
        )
        return to_list_array(
            match_structs, np.searchsorted(text_ids, np.arange(len(words.bounds)))
        )


def _scan(chunks: Batches, index: _InvertedIndex) -> Iterator[Columns]:
    for chunk in chunks:
        words = _tokenize(chunk["text"])
        yield {"n_words": words.counts(), "matches": index.matches(words)}
