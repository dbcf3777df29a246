"""Substring deduplication: remove passages that already occur in an earlier document.

Identical word windows have the same minimiser, the minimum hash of their word trigrams. Consecutive
windows usually share a minimiser, so they are shuffled to its bucket as one string, a super-k-mer.
This shuffles each word about three times instead of once per window. Each bucket sorts its windows
and compares the actual words, so hash collisions never affect the result.

Two measures limit the skew caused by frequent passages. Identical super-k-mers are deduplicated
map-side, so only the earliest is shuffled. In addition, a first pass detects hot minimisers, whose
windows are spread over all buckets by a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, struct

from stopwise.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    batch_by_size,
    list_lengths,
    to_list_array,
    find_duplicate_candidates,
    splitmix64,
    lengths_to_segment_ids,
    compress_records,
    to_struct_array,
    segment_sums,
    decompress_records,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    annotate_docs,
    estimate_num_buckets,
    select_id_and_text,
    map_buckets,
    map_columns,
    deduplicate_by_id,
    ensure_min_parallelism,
    total_text_bytes,
    unique_column_name,
)
from stopwise.llm.words import (
    TokenizedTexts,
    to_bytes_list,
    from_byte_buffer,
    hash_ngrams,
    dictionary_encode_strings,
    normalize_whitespace,
    to_byte_buffer,
    split_batches_by_text_size,
)

_MINIMISER_WORDS = 3
_WORD_REPLICATION_FACTOR = 3
_SLOTS_PER_BUCKET = 32
_MAX_SKEWED_SLOTS = 1 << 20
_BUFFER_BYTES = 12 << 20
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("slot", "<i4"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("size", "<i4"),
    ]
)
_SPAN_SCHEMA = "doc_id long, start int, end int"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 48 << 20
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the input
    text, not the cleaned text. Returns the documents with the cleaned `text`, plus `n_words` (the
    input word count), `n_removed` and `removed_spans` (zero-based, end-exclusive word ranges).
    Whitespace between retained words is preserved. A task sorts about `bucket_bytes` of text at a
    time.

    Null and empty texts are unchanged; a text with all its words removed becomes empty. Repeats
    within a document are ignored, and long texts are never truncated. Rows are deduplicated by id,
    keeping the greatest text. Rows with a null id cannot be ordered, so they are neither cleaned
    nor matched against. The output columns overwrite existing columns of the same name.
    """
    docs = deduplicate_by_id(docs)
    key_col = unique_column_name(docs, "spans_of")
    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = (
        find_repeated_spans(docs, window, bucket_bytes)
        .groupBy(col("doc_id").alias(key_col))
        .agg(collect_list(struct("start", "end")).alias(spans_col))
    )
    joined = docs.join(spans_by_doc, col("doc_id") == col(key_col), "left")
    return annotate_docs(
        joined, _cut_spans, _CLEANED_SCHEMA, also={"spans": spans_col}
    ).drop(key_col, spans_col)


def find_repeated_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the possibly overlapping word ranges that `remove_repeated_passages` removes."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    num_buckets = estimate_num_buckets(
        texts, _WORD_REPLICATION_FACTOR * total_text_bytes(texts), bucket_bytes
    )
    partitioner = _SlotPartitioner(window, num_buckets * _SLOTS_PER_BUCKET)
    texts = ensure_min_parallelism(texts)
    skewed_slots = docs.sparkSession.sparkContext.broadcast(
        _find_skewed_slots(texts, partitioner)
    )
    # Sort so that map-side deduplication is deterministic and a retried task emits the same rows.
    bucketed = map_columns(
        texts.sortWithinPartitions("doc_id"),
        _send,
        f"bucket int, places binary, strings binary, {_SPAN_SCHEMA}",
        routing=partitioner,
        crowded=skewed_slots,
    )
    return map_buckets(
        bucketed,
        num_buckets,
        _settle,
        _SPAN_SCHEMA,
        window=window,
        limit=3 * bucket_bytes // 2,
    )


@dataclass(frozen=True)
class _SuperKmers:
    """Runs of consecutive windows, each with its location and its words joined by single spaces."""

    places: np.ndarray
    strings: pa.Array

    @classmethod
    def together(cls, parts: Sequence[_SuperKmers]) -> _SuperKmers:
        locations = np.concatenate([part.places for part in parts])
        return cls(locations, pa.concat_arrays([part.strings for part in parts]))

    def take(self, indices: np.ndarray) -> _SuperKmers:
        return _SuperKmers(self.places[indices], self.strings.take(indices))

    def earliest(self) -> tuple[_SuperKmers, Columns]:
        """Drop super-k-mers that exactly match one from an earlier document.

        Returns the remaining super-k-mers, sorted by slot, and the spans of the duplicates.
        """
        is_duplicate = _occurs_in_earlier_doc(self.strings, self.places["doc_id"])
        keep_indices = np.flatnonzero(~is_duplicate)
        duplicates = self.places[is_duplicate]
        slot_order = keep_indices[
            np.argsort(self.places["slot"][keep_indices], kind="stable")
        ]
        return self.take(slot_order), _merge_spans(
            duplicates["doc_id"], duplicates["start"], duplicates["words"]
        )

    def repeated_windows(self, window: int) -> Columns:
        """Return the spans of windows that also occur in a super-k-mer from an earlier document."""
        words = TokenizedTexts.of(self.strings)
        window_starts, kmer_indices = words.windows(window)
        candidates = find_duplicate_candidates(
            hash_ngrams(words.hashes(), window)[window_starts]
        )
        window_starts = window_starts[candidates]
        kmer_indices = kmer_indices[candidates]
        locations = self.places[kmer_indices]
        is_duplicate = _occurs_in_earlier_doc(
            words.excerpts(window_starts, window), locations["doc_id"]
        )
        starts = locations["start"] + window_starts - words.bounds[kmer_indices]
        return _merge_spans(
            locations["doc_id"][is_duplicate], starts[is_duplicate], window
        )


@dataclass(frozen=True)
class _SlotPartitioner:
    """Assigns each window to a slot. A bucket is a range of slots, sorted one at a time."""

    window: int
    slots: int

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys) % np.uint64(self.slots)).astype(np.int32)

    def runs(
        self, words: TokenizedTexts, crowded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the first word index, word count, text index and slot of each super-k-mer."""
        hashes = words.hashes()
        window_starts, text_indices = words.windows(self.window)
        ngram_size = min(_MINIMISER_WORDS, self.window)
        ngram_hashes = hash_ngrams(hashes, ngram_size)
        num_positions = max(len(hashes) - self.window + 1, 0)
        shifted = (
            ngram_hashes[shift : shift + num_positions]
            for shift in range(self.window - ngram_size + 1)
        )
        keys = reduce(np.minimum, shifted)[window_starts]
        run_starts, run_lengths = find_equal_runs(text_indices, keys)
        is_skewed = np.repeat(
            np.isin(self.slot(keys[run_starts]), crowded), run_lengths
        )
        if is_skewed.any():
            keys[is_skewed] = hash_ngrams(splitmix64(hashes), self.window)[
                window_starts[is_skewed]
            ]
            run_starts, run_lengths = find_equal_runs(text_indices, keys)
        return (
            window_starts[run_starts],
            run_lengths + self.window - 1,
            text_indices[run_starts],
            self.slot(keys[run_starts]),
        )

    def super_kmers(self, chunk: pa.RecordBatch, crowded: np.ndarray) -> _SuperKmers:
        words = TokenizedTexts.of(normalize_whitespace(chunk["text"]))
        starts, word_counts, text_indices, slots = self.runs(words, crowded)
        strings = words.excerpts(starts, word_counts)
        doc_ids = chunk["doc_id"].to_numpy()[text_indices]
        byte_sizes = pc.binary_length(strings).to_numpy()
        fields = [
            doc_ids,
            slots,
            starts - words.bounds[text_indices],
            word_counts,
            byte_sizes,
        ]
        return _SuperKmers(
            np.asarray(np.rec.fromarrays(fields, _LOCATION_DTYPE), _LOCATION_DTYPE),
            strings,
        )


def _find_skewed_slots(texts: DataFrame, routing: _SlotPartitioner) -> np.ndarray:
    """Return the slots with over twice the mean load. These affect balancing only, not results."""
    load_sums = (F.sum(col("loads")[i]) for i in range(_SLOTS_PER_BUCKET))
    top_slots = (
        map_columns(
            texts, _weigh_slots, "bucket int, loads array<long>", routing=routing
        )
        .groupBy("bucket")
        .agg(array(*load_sums).alias("loads"))
        .selectExpr("bucket", "posexplode(loads) AS (place, words)")
        .selectExpr(f"bucket * {_SLOTS_PER_BUCKET} + place AS slot", "words")
        .rollup("slot")
        .agg(F.sum("words").alias("words"))
        .orderBy(desc("words"), "slot")
        .limit(min(routing.slots // 2, _MAX_SKEWED_SLOTS) + 1)
        .toArrow()
    )
    # The first row is the rollup's grand total.
    slots = top_slots["slot"][1:].to_numpy()
    word_counts = top_slots["words"].to_numpy()
    return slots[word_counts[1:] > 2 * word_counts[:1].sum() / routing.slots]


def _weigh_slots(batches: Batches, routing: _SlotPartitioner) -> Iterator[Columns]:
    """Count the words assigned to each slot, yielding one row per chunk and bucket."""
    width = _SLOTS_PER_BUCKET
    for chunk in split_batches_by_text_size(batches):
        _, word_counts, _, slots = routing.runs(
            TokenizedTexts.of(chunk["text"]), np.empty(0, np.int32)
        )
        buckets, bucket_indices = np.unique(slots // width, return_inverse=True)
        loads = np.bincount(
            bucket_indices * width + slots % width, word_counts, len(buckets) * width
        )
        offsets = np.arange(len(buckets) + 1) * width
        yield {
            "bucket": buckets,
            "loads": to_list_array(loads.astype(np.int64), offsets),
        }


def _send(
    batches: Batches, routing: _SlotPartitioner, crowded: Broadcast
) -> Iterator[Columns]:
    """Yield compressed super-k-mers by bucket, plus the duplicate spans found map-side."""
    super_kmers = (
        routing.super_kmers(chunk, crowded.value)
        for chunk in split_batches_by_text_size(batches)
    )
    for parts in batch_by_size(
        super_kmers, lambda part: part.strings.nbytes, _BUFFER_BYTES
    ):
        deduplicated, spans = _SuperKmers.together(parts).earliest()
        yield spans
        buckets = deduplicated.places["slot"] // _SLOTS_PER_BUCKET
        run_starts, run_lengths = find_equal_runs(buckets)
        (data, byte_offsets), bucket_offsets = to_byte_buffer(
            deduplicated.strings
        ), lengths_to_offsets(run_lengths)
        yield {
            "bucket": buckets[run_starts],
            "places": compress_records(deduplicated.places, bucket_offsets),
            "strings": compress_records(data, byte_offsets[bucket_offsets]),
        }


def _settle(batches: Batches, window: int, limit: int) -> Iterator[Columns]:
    """Yield one bucket's repeated spans, deduplicating its buffer when it exceeds `limit` bytes."""
    buffered: list[_SuperKmers] = []
    for batch in batches:
        map_side_spans = batch.filter(batch["bucket"].is_null())
        yield {name: map_side_spans[name] for name in ("doc_id", "start", "end")}
        locations = decompress_records(
            to_bytes_list(batch["places"].drop_null()), _LOCATION_DTYPE
        )
        data = decompress_records(
            to_bytes_list(batch["strings"].drop_null()), np.dtype(np.uint8)
        )
        buffered.append(
            _SuperKmers(
                locations, from_byte_buffer(data, lengths_to_offsets(locations["size"]))
            )
        )
        if sum(part.strings.nbytes for part in buffered) > limit:
            deduplicated, spans = _SuperKmers.together(buffered).earliest()
            buffered, limit = [deduplicated], max(
                limit, 2 * deduplicated.strings.nbytes
            )
            yield spans

    slots = [part.places["slot"] % _SLOTS_PER_BUCKET for part in buffered]
    num_passes = min(
        sum(part.strings.nbytes for part in buffered) // (1 << 20) + 1,
        _SLOTS_PER_BUCKET,
    )
    for pass_index in range(num_passes):
        parts = [
            p.take(np.flatnonzero(s % num_passes == pass_index))
            for p, s in zip(buffered, slots)
        ]
        deduplicated, spans = _SuperKmers.together(parts).earliest()
        yield spans
        yield deduplicated.repeated_windows(window)


def _occurs_in_earlier_doc(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur in a document with a lower id."""
    codes, dictionary = dictionary_encode_strings(strings)
    min_doc_ids = np.full(len(dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[codes]


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> Columns:
    """Sort the spans and merge overlapping or adjacent ones within each document."""
    order = np.lexsort([starts, doc_ids])
    doc_ids, starts, ends = doc_ids[order], starts[order], (starts + lengths)[order]
    doc_offsets = lengths_to_segment_ids(find_equal_runs(doc_ids)[1]) << 32
    prev_max_end = np.maximum.accumulate(np.append(-1, doc_offsets + ends))[:-1]
    group_starts = np.flatnonzero(doc_offsets + starts > prev_max_end)
    ends = np.maximum.reduceat(ends, group_starts)
    return {"doc_id": doc_ids[group_starts], "start": starts[group_starts], "end": ends}


def _cut_spans(chunks: Batches) -> Iterator[Columns]:
    for chunk in chunks:
        words, (data, byte_offsets) = TokenizedTexts.of(chunk["text"]), to_byte_buffer(
            chunk["text"]
        )
        starts, ends = (
            field.to_numpy() for field in chunk["spans"].flatten().flatten()
        )
        spans = _merge_spans(
            lengths_to_segment_ids(list_lengths(chunk["spans"])), starts, ends - starts
        )
        rows, starts, ends = spans.values()
        span_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))

        # Remove each span's trailing whitespace, and its leading whitespace if it ends the text.
        start_word = words.bounds[rows] + starts
        end_word = words.bounds[rows] + ends
        at_text_end = end_word == words.bounds[rows + 1]
        prev_word_end = np.where(
            starts > 0, words.ends[start_word - 1], byte_offsets[rows]
        )
        cut_from = np.where(at_text_end, prev_word_end, words.starts[start_word])
        cut_to = np.where(
            at_text_end,
            byte_offsets[rows + 1],
            words.starts.take(end_word, mode="clip"),
        )
        segment_lengths = np.diff(
            np.r_[0, np.column_stack([cut_from, cut_to]).ravel(), len(data)]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        texts = from_byte_buffer(
            retained_bytes,
            byte_offsets - lengths_to_offsets(cut_to - cut_from)[span_offsets],
        )
        yield {
            "text": pc.if_else(
                chunk["text"].is_valid(), texts.view(pa.large_string()), None
            ),
            "n_words": words.counts(),
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed_spans": to_list_array(
                to_struct_array(start=starts, end=ends), span_offsets
            ),
        }
