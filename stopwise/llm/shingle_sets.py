"""Compact, globally ordered shingle sets for pairwise document comparison.

Shingles that occur in exactly the same documents are indistinguishable in any comparison, so they
are collapsed into one weighted token. Shingles unique to a document only need to be counted. Most
sets therefore shrink to a few tokens while intersection sizes stay exact. Tokens are sorted by
ascending document frequency.

To find the documents that contain a shingle, each task pre-aggregates its own matching documents
into a group and emits one posting for that group. The group key is the first document id (`lead`)
and the sum of the remaining ids' hashes (`others`). These sums are additive, so the shingle's bucket
can compute a signature of all its documents without receiving their ids. This limits skew: even for
a shingle in a third of the corpus, the number of postings scales only with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from stopwise.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    batch_by_size,
    find_duplicate_candidates,
    splitmix64,
    lengths_to_segment_ids,
    compress_records,
    concat_ranges,
    decompress_records,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    estimate_num_buckets,
    map_buckets,
    map_columns,
    ensure_min_parallelism,
    total_text_bytes,
)
from stopwise.llm.words import (
    TokenizedTexts,
    to_bytes_list,
    hash_ngrams,
    split_batches_by_text_size,
)
from stopwise.scratch import StagingArea

_POSTING_DTYPE = np.dtype(
    [("shingle", "<u8"), ("lead", "<i8"), ("others", "<i8"), ("holders", "<i4")]
)
_POSTING_BATCH_SIZE = 1 << 20
_MEMBER_SCHEMA = "lead long, others long, doc_id long, size long"
_TOKEN_SCHEMA = "frequency long, first long, signature long, weight long"


def build_shingle_sets(
    texts: DataFrame, words: int, bucket_bytes: int, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set `size`, and `size` plus `tokens` for those that share a shingle.

    A token is a struct of its document `frequency`, its `first` document id, the `signature` of all
    documents containing it, and its `weight`. Shingles are identified by 64-bit hashes.
    """
    buckets = estimate_num_buckets(texts, total_text_bytes(texts), bucket_bytes)
    # Sort for determinism, so that a retried task forms the same document groups.
    postings = map_columns(
        ensure_min_parallelism(texts).sortWithinPartitions("doc_id"),
        _post,
        f"bucket int, postings binary, {_MEMBER_SCHEMA}",
        words=words,
        buckets=buckets,
    )
    aggregated = staging.keep(
        map_buckets(
            postings, buckets, _name_tokens, f"{_MEMBER_SCHEMA}, {_TOKEN_SCHEMA}"
        )
    )

    members = aggregated.filter("doc_id IS NOT NULL").select(
        "lead", "others", "doc_id", "size"
    )
    tokens = (
        aggregated.filter("weight IS NOT NULL")
        .repartition("lead", "others")
        .groupBy("lead", "others", "frequency", "first", "signature")
        .agg(F.sum("weight").alias("weight"))
    )
    token_struct = struct("frequency", "first", "signature", "weight")
    shingle_sets = (
        members.join(tokens, ["lead", "others"])
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(
            F.sum("weight").alias("shared"),
            sort_array(collect_list(token_struct)).alias("tokens"),
        )
    )
    return members.filter("others = 0").select("doc_id", "size"), shingle_sets


def _hash_shingles(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document ids, per-document shingle counts and shingle hashes, including duplicates."""
    tokenized = TokenizedTexts.of(batch["text"], lower=True)
    word_hashes = tokenized.hashes()
    lengths = tokenized.counts()
    ngram_hashes = np.append(
        hash_ngrams(word_hashes, shingle_size), np.zeros(shingle_size, dtype=np.uint64)
    )
    for length in np.unique(lengths[(lengths > 0) & (lengths < shingle_size)]):
        doc_starts = tokenized.bounds[:-1][lengths == length]
        short_doc_hashes = word_hashes[
            concat_ranges(doc_starts, np.full(len(doc_starts), length))
        ]
        ngram_hashes[doc_starts] = hash_ngrams(short_doc_hashes, length)[::length]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    return (
        batch["doc_id"].to_numpy(),
        counts,
        ngram_hashes[concat_ranges(tokenized.bounds[:-1], counts)],
    )


def _group_duplicate_candidates(shingles: np.ndarray) -> np.ndarray:
    """Return the indices of potentially duplicated shingles, stably sorted by shingle hash."""
    candidates = find_duplicate_candidates(shingles)
    return candidates[np.argsort(shingles[candidates], kind="stable")]


def _post(batches: Batches, words: int, buckets: int) -> Iterator[Columns]:
    """Yield membership rows for each document group, and compressed postings for each bucket."""
    hashed_batches = (
        _hash_shingles(batch, words) for batch in split_batches_by_text_size(batches)
    )
    for parts in batch_by_size(
        hashed_batches, lambda part: len(part[0]) + len(part[2]), _POSTING_BATCH_SIZE
    ):
        doc_ids, counts, shingles = map(np.concatenate, zip(*parts))
        doc_indices = lengths_to_segment_ids(counts)
        candidates = _group_duplicate_candidates(shingles)
        run_starts, occurrences = find_equal_runs(
            shingles[candidates], doc_indices[candidates]
        )
        deduped_indices = candidates[run_starts]
        set_sizes = counts - np.bincount(
            doc_indices[deduped_indices], occurrences - 1, len(doc_ids)
        ).astype(np.int64)
        yield {
            "lead": doc_ids,
            "others": np.zeros_like(doc_ids),
            "doc_id": doc_ids,
            "size": set_sizes,
        }

        run_starts, doc_counts = find_equal_runs(shingles[deduped_indices])
        lead_indices = deduped_indices[run_starts]
        id_hashes = splitmix64(doc_ids)[doc_indices[deduped_indices]]
        hash_sums = (
            np.add.reduceat(id_hashes, run_starts) - id_hashes[run_starts]
        ).view(np.int64)
        groups = np.flatnonzero(doc_counts > 1)
        groups = groups[
            np.lexsort([hash_sums[groups], doc_indices[lead_indices[groups]]])
        ]
        groups = groups[
            find_equal_runs(hash_sums[groups], doc_indices[lead_indices[groups]])[0]
        ]
        members = doc_indices[
            deduped_indices[concat_ranges(run_starts[groups], doc_counts[groups])]
        ]
        yield {
            "lead": np.repeat(
                doc_ids[doc_indices[lead_indices[groups]]], doc_counts[groups]
            ),
            "others": np.repeat(hash_sums[groups], doc_counts[groups]),
            "doc_id": doc_ids[members],
            "size": set_sizes[members],
        }

        postings = np.zeros(len(shingles), _POSTING_DTYPE)
        postings["shingle"], postings["lead"], postings["holders"] = (
            shingles,
            doc_ids[doc_indices],
            1,
        )
        postings["holders"][candidates] = 0
        postings["holders"][lead_indices], postings["others"][lead_indices] = (
            doc_counts,
            hash_sums,
        )
        emit_indices = np.flatnonzero(postings["holders"])
        sort_keys = np.sort(
            (shingles[emit_indices] % np.uint64(buckets)).view(np.int64) << 32
            | emit_indices
        )
        run_starts, run_lengths = find_equal_runs(sort_keys >> 32)
        compressed = compress_records(
            postings.take(sort_keys & 0xFFFFFFFF), lengths_to_offsets(run_lengths)
        )
        yield {"bucket": sort_keys[run_starts] >> 32, "postings": compressed}


def _name_tokens(batches: Batches) -> Iterator[Columns]:
    """Count this bucket's shingles per document group and token. Membership rows pass through."""
    compressed = []
    for batch in batches:
        members = batch.filter(batch["bucket"].is_null())
        yield {name: members[name] for name in ("lead", "others", "doc_id", "size")}
        compressed += to_bytes_list(batch["postings"].drop_null())

    postings = decompress_records(compressed, _POSTING_DTYPE)
    maybe_shared = postings["holders"] > 1
    maybe_shared[find_duplicate_candidates(postings["shingle"])] = True
    postings = postings[maybe_shared]
    postings = postings.take(np.argsort(postings["shingle"]))
    lead_ids = postings["lead"].copy()
    hash_sums = postings["others"].copy()
    run_starts, group_counts = find_equal_runs(postings["shingle"])
    token_columns = {
        "frequency": np.add.reduceat(postings["holders"].astype(np.int64), run_starts),
        "first": np.minimum.reduceat(lead_ids, run_starts),
        "signature": np.add.reduceat(
            splitmix64(lead_ids).view(np.int64) + hash_sums, run_starts
        ),
    }
    columns = {"lead": lead_ids, "others": hash_sums} | {
        k: np.repeat(v, group_counts) for k, v in token_columns.items()
    }
    shared_shingles = pa.table(columns).filter(columns["frequency"] > 1)
    token_weights = shared_shingles.group_by(
        list(columns), use_threads=False
    ).aggregate([([], "count_all")])
    token_weights = token_weights.rename_columns({"count_all": "weight"}).sort_by(
        "lead"
    )
    for batch in token_weights.to_batches():
        yield dict(zip(batch.column_names, batch.columns))
