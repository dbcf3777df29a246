"""Tests for embedding deduplication, checked against all-pairs cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm import embedding_copies, queries
from stopwise.llm.embedding_copies import cluster_duplicate_embeddings
from stopwise.llm.quantiser import Quantiser
from stopwise.llm.tiles import by_tile
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import index_by_id, with_conflicting_columns, write_tables


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(
    vectors: np.ndarray, low: float, high: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a near-duplicate of each unit vector, with cosine similarity in [`low`, `high`]."""
    noise = rng.normal(size=vectors.shape)
    cosines = rng.uniform(low, high, (len(vectors), 1))
    noise = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * noise


def make_embeddings_table(vectors: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})


def links(df) -> dict[int, tuple[int, int]]:
    rows_by_id = index_by_id(df, "vec_id")
    assert all(
        row["kept"] == (row["component_id"] == vec_id)
        for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }


def test_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(4000, 64)))
    above_threshold = perturb_vectors(originals[:800], 0.95, 0.96, rng)
    below_threshold = perturb_vectors(originals[-400:], 0.94, 0.95, rng)
    vectors = rng.permutation(
        np.vstack([originals, above_threshold, below_threshold])
    ).astype(np.float32)
    result_df = queries.embedding_dedup(
        spark, write_tables(tmp_path, embeddings=make_embeddings_table(vectors))
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    actual = links(result_df)
    expected = plain.cosine_groups(vectors)
    assert all(actual[vec_id] in (expected[vec_id], (0, vec_id)) for vec_id in expected)
    assert (
        sum(n for n, _ in actual.values())
        >= 0.98 * sum(n for n, _ in expected.values())
        > 1500
    )


def test_recall_in_high_dimensions_with_hundreds_of_centroids_per_subspace():
    rng = np.random.default_rng(4)
    originals = normalize_vectors(rng.normal(size=(1000, 256)))
    vectors = np.vstack([originals, perturb_vectors(originals, 0.95, 0.96, rng)])
    # Keep the searched vectors out of the training sample, as in a table with millions of rows.
    sample = normalize_vectors(rng.normal(size=(8192, 256)))
    quantiser = Quantiser.fit(sample, lists=300**2, threshold=0.95, recall=0.98)
    list_ids = quantiser.nearest_lists(vectors)
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= 0.95, 1))
    is_recalled = (list_ids[a] == list_ids[b, :1]).any(axis=1) | (
        list_ids[b] == list_ids[a, :1]
    ).any(axis=1)
    assert quantiser.coarse.shape[1] == 300 and len(is_recalled) == 1000
    assert is_recalled.mean() >= 0.98


def test_recall_with_short_inverted_lists_and_small_training_sample(spark):
    rng = np.random.default_rng(5)
    originals = normalize_vectors(rng.normal(size=(4000, 256)))
    vectors = rng.permutation(
        np.vstack([originals, perturb_vectors(originals[:1000], 0.95, 0.96, rng)])
    )
    embeddings_df = spark.createDataFrame(make_embeddings_table(vectors))
    actual = links(
        cluster_duplicate_embeddings(embeddings_df, list_rows=1, sample_rows=1024)
    )
    expected = plain.cosine_groups(vectors)
    assert all(actual[vec_id] in (expected[vec_id], (0, vec_id)) for vec_id in expected)
    assert (
        sum(n for n, _ in actual.values())
        >= 0.98 * sum(n for n, _ in expected.values())
        > 1900
    )


def test_probes_all_lists_when_sample_is_too_small_for_holdout():
    sample = normalize_vectors(np.random.default_rng(6).normal(size=(3, 64)))
    assert Quantiser.fit(sample, lists=100, threshold=0.95, recall=0.98).probes == 9


def test_link_counts_are_exact_for_large_clusters_in_small_tiles(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(300, 20)))
    dense_cluster = perturb_vectors(np.tile(originals[0], (400, 1)), 0.95, 1, rng)
    parts = [
        originals,
        dense_cluster,
        np.tile(dense_cluster[0], (100, 1)),
        3 * originals[:50],
        originals[40:60],
    ]
    vectors = rng.permutation(np.vstack(parts))
    embeddings_df = spark.createDataFrame(make_embeddings_table(vectors))
    result_df = cluster_duplicate_embeddings(embeddings_df, recall=1, block_rows=128)
    assert links(result_df) == plain.cosine_groups(vectors)


def test_quantised_codes_prune_most_pairs_without_false_negatives():
    rng = np.random.default_rng(2)
    indexed_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    query_vectors = perturb_vectors(indexed_vectors[:500], 0.95, 0.951, rng)
    quantiser = Quantiser.fit(indexed_vectors, lists=100, threshold=0.95, recall=0.98)
    candidate_mask = quantiser.candidates(
        query_vectors, 0, *quantiser.encode(indexed_vectors, np.zeros(3000, dtype=int))
    )
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.01
    assert 1 < quantiser.probes < 30 and not len(quantiser.hubs)


def test_links_are_exact_and_only_candidates_are_shuffled_at_full_precision(
    spark, monkeypatch
):
    def spy_by_tile(df, partitions):
        shuffled_counts["exact" if "embedding" in df.columns else "rounded"] = (
            df.count()
        )
        return by_tile(df, partitions)

    shuffled_counts = {}
    rng = np.random.default_rng(3)
    monkeypatch.setattr(embedding_copies, "by_tile", spy_by_tile)
    # Heavy tails give some vectors one large coordinate, and thus a coarse quantisation step.
    originals = normalize_vectors(rng.standard_t(3, size=(2000, 64)))
    above_threshold = perturb_vectors(originals[:100], 0.95 + 1e-9, 0.95 + 1e-7, rng)
    below_threshold = perturb_vectors(originals[-100:], 0.95 - 1e-7, 0.95 - 1e-9, rng)
    vectors = np.vstack([originals, above_threshold, below_threshold])
    result_df = cluster_duplicate_embeddings(
        spark.createDataFrame(make_embeddings_table(vectors)), list_rows=5000
    )
    assert links(result_df) == plain.cosine_groups(vectors)
    assert 2 * 400 <= shuffled_counts["exact"] < shuffled_counts["rounded"] / 4


def test_handles_invalid_and_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    collinear_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e200, 1e200]),
        (22, [1e-200, 1e-200]),
    ]
    other_rows = [
        (23, [-1.0, -1.0]),
        (24, [1.0, 1.0, 0.0]),
        (25, [2.0] * 30),
        (26, [3.0] * 30),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *collinear_rows,
        *other_rows,
        (None, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    singletons = {vec_id: (0, vec_id) for vec_id in (*range(14), 23, 24)}
    duplicates = dict.fromkeys((20, 21, 22), (2, 20)) | dict.fromkeys((25, 26), (1, 25))
    assert (
        links(
            cluster_duplicate_embeddings(
                with_conflicting_columns(embeddings_df, "copies", "kept")
            )
        )
        == singletons | duplicates
    )


@pytest.mark.parametrize("count", [0, 1])
def test_handles_empty_and_single_row_input(spark, count):
    embeddings_df = spark.createDataFrame(
        [(5, [2.0])][:count], "vec_id long, embedding array<float>"
    )
    assert (
        len(
            records(
                cluster_duplicate_embeddings(embeddings_df).filter(
                    "kept AND n_links = 0"
                )
            )
        )
        == count
    )
