"""Tests that packed sequences and binary shards contain every token exactly once."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stopwise.llm import queries
from stopwise.llm.packing import (
    pack_balanced_windows,
    largest_differencing,
    pack_sequences,
)
from stopwise.llm.token_shards import (
    best_fit_decreasing,
    position_ids,
    read_segments,
    write_token_shards,
)
from tests.comparison import assert_same_rows, records
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.llm.test_token_counts import encode_with_reference_tokenizer

EDGE_CASE_ROWS = [
    (1, "the cat"),
    (1, "the cat"),
    (2, "a"),
    (2, "b b"),
    (3, None),
    (None, "no id at all"),
]


def assert_packed(
    segments: list[dict], texts: dict, eos_id: int, *sequence_key_cols: str
) -> list[int]:
    """Assert that segments cover each document and sequence without gaps or overlaps.

    Returns the length of each sequence.
    """
    expected_ids = dict(
        zip(texts, encode_with_reference_tokenizer("byte_bpe_50k.json", texts.values()))
    )
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        ids = np.array([*expected_ids[segment["doc_id"]], eos_id], "<u4")
        assert (segment["start"], segment["doc_tokens"]) == (
            doc_lengths[segment["doc_id"]],
            len(ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            ids[segment["start"] :][: segment["length"]]
        )
        doc_lengths[segment["doc_id"]] += segment["length"]
    assert doc_lengths == {doc_id: len(ids) + 1 for doc_id, ids in expected_ids.items()}
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        key = tuple(segment[name] for name in sequence_key_cols)
        assert segment["offset"] == sequence_lengths[key] and segment["length"] > 0
        sequence_lengths[key] += segment["length"]
    return list(sequence_lengths.values())


def test_largest_differencing_balances_loads():
    lengths = [8, 7, 6, 5, 4]
    assert [load for load, _ in largest_differencing(lengths, range(5), 2)] == [14, 16]
    assert [load for load, _ in largest_differencing(lengths, range(5), 3)] == [
        8,
        11,
        11,
    ]


def test_adds_windows_on_overflow():
    assert len(pack_balanced_windows([4] * 5, 10)) == 3
    assert pack_balanced_windows([], 10) == []


@pytest.mark.parametrize("seed", range(10))
def test_windows_contain_all_segments_within_capacity(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([30, 100])) for _ in range(300)]
    windows = pack_balanced_windows(lengths, 100)
    assert sorted(i for window in windows for i in window) == list(range(300))
    assert max(sum(lengths[i] for i in window) for window in windows) <= 100
    assert len(windows) <= 1.05 * sum(lengths) / 100


@pytest.mark.parametrize("capacity", [1, 64, 100])
def test_best_fit_decreasing_picks_fullest_row_that_fits(capacity):
    rng = random.Random(capacity)
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    rows, offsets = best_fit_decreasing(lengths, capacity)
    row_loads = defaultdict(int)
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        candidate_loads = [
            load for load in row_loads.values() if load + lengths[i] <= capacity
        ]
        assert offsets[i] == row_loads[rows[i]] == max(candidate_loads, default=0)
        row_loads[rows[i]] += lengths[i]


def test_sequence_packing_query_packs_all_tokens_densely(spark, texts, corpus_dir):
    result_df = queries.sequence_packing(spark, corpus_dir)
    expected_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert result_df.dtypes == [(name, "bigint") for name in expected_columns]
    lengths = assert_packed(records(result_df), texts, 1, "sequence_id")
    assert max(lengths) == 2048 and np.mean(lengths) > 0.98 * 2048


def test_splits_documents_to_limit_padding_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, dict.fromkeys(range(300), " a" * 34))
    sequences, repartitioned_sequences = (
        records(pack_sequences(df, length=100, pad_id=9, group_docs=150))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_same_rows(sequences, repartitioned_sequences)
    assert (
        len(sequences) <= 107 and sum(row["n_tokens"] for row in sequences) == 300 * 35
    )
    assert len(records(pack_sequences(docs_df, length=100, max_padding=100))) == 150


@pytest.mark.parametrize(
    ("rows", "tokens", "size"), [(EDGE_CASE_ROWS, 12, 20), (EDGE_CASE_ROWS[3:5], 4, 4)]
)
def test_handles_padding_duplicates_and_nulls(spark, rows, tokens, size):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "length")
    (sequence,) = records(pack_sequences(docs_df, length=20, pad_id=9))
    ids = np.frombuffer(sequence["ids"], "<u4")
    assert (sequence["n_tokens"], sequence["n_padding"], len(ids)) == (
        tokens,
        size - tokens,
        size,
    )
    assert {segment["doc_id"] for segment in sequence["pieces"]} == {
        doc_id for doc_id, _ in rows
    }
    assert set(ids[tokens:]) <= {9} and ids[tokens - 1] == 1


def test_token_shards_query_packs_all_tokens_densely(spark, texts, corpus_dir):
    segments = records(queries.token_shards(spark, corpus_dir))
    lengths = assert_packed(segments, texts, 50256, "shard", "row")
    assert max(lengths) == 2048 and np.mean(lengths) > 0.98 * 2048
    assert all(segment["start"] % 2048 == 0 for segment in segments)


def test_writes_expected_shard_files(spark, tmp_path):
    output_dir = tmp_path / "my shards"
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "shard"
    )
    write_token_shards(docs_df, output_dir, length=4, end_id=7)
    array_names = ("cu_seqlens", "ids", "resets")
    assert sorted(path.name for path in (output_dir / "shards").iterdir()) == [
        f"{0:015d}.{name}.npy" for name in array_names
    ]
    cu_seqlens, ids, resets = (
        np.load(output_dir / f"shards/{0:015d}.{name}.npy", "r") for name in array_names
    )
    null_id_tokens, doc1_tokens, doc2_tokens = encode_with_reference_tokenizer(
        "byte_bpe_50k.json", ["no id at all", "the cat", "b b"]
    )
    assert ids.dtype == np.uint16 and ids.tolist() == [
        null_id_tokens,
        [*doc1_tokens, 7, 7],
        [*doc2_tokens, 7, 7],
    ]
    assert cu_seqlens.tolist() == [0, 4, 7, 8, 11, 12]
    assert position_ids(resets, 4).tolist() == [
        [0, 1, 2, 3],
        [0, 1, 2, 0],
        [0, 1, 2, 0],
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, output_dir)


def test_handles_empty_input(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    assert (
        records(pack_sequences(docs_df))
        == records(write_token_shards(docs_df, tmp_path))
        == []
    )
    assert records(read_segments(spark, tmp_path)) == []
