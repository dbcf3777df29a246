"""Tests that the Jaccard similarity join yields the same clusters as an all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from stopwise.llm import queries
from stopwise.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from stopwise.llm.prefix_tree import PrefixTree
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def collect_groups(df) -> dict[int, tuple]:
    return {doc_id: tuple(row.values()) for doc_id, row in index_by_id(df).items()}


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_finds_similar_pairs(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 5, 12)
    token_probs = rng.random(12) ** 0.3
    token_sets = [
        np.flatnonzero((rng.random(12) < token_probs) | (np.arange(12) == 5))
        for _ in range(40)
    ]
    sizes = np.array([weights[tokens].sum() + rng.integers(3) for tokens in token_sets])
    tree = PrefixTree(token_sets, sizes, weights)
    threshold = Fraction(seed % 4 + 5, 10)
    for set_id in range(25):
        tree.store(set_id)
    actual = {
        (a, b)
        for a, matches in tree.similar(np.arange(10, 40), threshold)
        for b in matches
    }

    def is_similar(a: int, b: int) -> bool:
        overlap = int(weights[np.intersect1d(token_sets[a], token_sets[b])].sum())
        return overlap >= threshold * int(sizes[a] + sizes[b] - overlap)

    assert actual == {
        (a, b) for a in range(25) for b in range(10, 40) if is_similar(a, b)
    }


def test_jaccard_groups_matches_reference(spark, texts, corpus_dir):
    result_df = queries.jaccard_groups(spark, corpus_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert collect_groups(result_df) == {
        doc_id: expected[:2] for doc_id, expected in plain.jaccard_groups(texts).items()
    }


@pytest.mark.parametrize(("words", "threshold"), [(5, "0.8"), (2, "0.55")])
def test_clusters_variants_chains_and_threshold_ties_in_small_blocks(
    spark, as_on_a_cluster, words, threshold
):
    rng = random.Random(words)
    variants = [
        apply_random_edits(
            generate_words(1, 150), rng.randrange(120 // words**2 + 2), rng
        )
        for _ in range(250)
    ]
    variants_without_original = [
        apply_random_edits(generate_words(2, 100), 50 // words**2, rng)
        for _ in range(80)
    ]
    sliding_windows = [
        generate_words(3, 900)[start : start + 100] for start in range(0, 800, 9)
    ]
    prefixes = [
        generate_words(4, 200)[:length]
        for length in (1, 2, 3, 4, 4, 5, 6, 8, 9, 20, 24, 30, 84, 104)
    ]
    binary_vocab_docs = [
        generate_words(seed, rng.randrange(60), vocabulary=2) for seed in range(100)
    ]
    all_docs = [
        *variants,
        *variants[:20],
        *variants_without_original,
        *sliding_windows,
        *prefixes,
        *binary_vocab_docs,
    ]
    rng.shuffle(all_docs)
    texts = {
        doc_id: rng.choice([str, str.upper])(" ".join(doc_words))
        for doc_id, doc_words in enumerate(all_docs, -50)
    }
    docs_df = make_documents_df(spark, texts)
    result_df = cluster_near_duplicates(
        docs_df, words, float(threshold), count_links=True, block_sets=24
    )
    expected = plain.jaccard_groups(texts, words, threshold)
    assert collect_groups(result_df) == expected
    assert (
        10 < len({component for _, component, _ in expected.values()}) < len(texts) / 2
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [(3, "A b"), (3, "A b"), (7, "a  B"), (8, "É"), (9, "é")]
    rows += [(1, ""), (2, None), (None, "a b")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "copy_id", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert index_by_id(deduplicated_df).keys() == {1, 2, 3, 8, 9, None}


def test_handles_empty_input(spark):
    assert records(cluster_near_duplicates(make_documents_df(spark, []))) == []
