"""Tests that operators process texts larger than any batch or chunk without truncation."""

import pytest

from stopwise.llm import queries
from stopwise.llm.neighbours import fit_neighbours, score_by_neighbours
from tests.comparison import records
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    generate_words,
    table,
    write_tables,
)

WORD_COUNT = 700_000
LARGE_TEXT = " ".join(generate_words(0, WORD_COUNT, vocabulary=1000))


@pytest.fixture(scope="module")
def giants(tmp_path_factory) -> str:
    documents = table({1: LARGE_TEXT, 2: f"{LARGE_TEXT} MIT license"})
    return write_tables(tmp_path_factory.mktemp("giants"), documents=documents)


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (queries.substring_dedup, {"n_words": WORD_COUNT + 2, "n_removed": WORD_COUNT}),
        (queries.jaccard_groups, {"n_shingles": WORD_COUNT - 2, "component_id": 1}),
        (
            queries.sentencepiece_ids,
            {"n_chunks": len(LARGE_TEXT) // 32_768 + 1, "round_trip": True},
        ),
        (queries.quality_rules, {"n_words": WORD_COUNT + 2, "base_failed": False}),
        (queries.token_counts, {"n_tokens": len(LARGE_TEXT.replace(" ", "")) + 2}),
        (queries.license_scan, {"first_word": WORD_COUNT, "labels": "mit"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_large_text_is_not_truncated(spark, giants, query, wanted):
    assert index_by_id(query(spark, giants).select("doc_id", *wanted))[2] == wanted


@pytest.mark.parametrize("query", [queries.sequence_packing, queries.token_shards])
def test_packing_preserves_all_tokens(spark, giants, query):
    totals = records(query(spark, giants).groupBy("doc_tokens").sum("length"))
    assert len(totals) == 2 and all(
        row["doc_tokens"] == row["sum(length)"] for row in totals
    )


def test_classifier_scores_text_beyond_high_quality_prefix(spark):
    good_text = LARGE_TEXT[:200_000]
    spam_text = "BUY!! "
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, label int")
    model = fit_neighbours(
        make_documents_df(spark, {0: spam_text * 100, 1: good_text}), labels_df
    )
    scored_df = score_by_neighbours(
        make_documents_df(spark, {2: f"{good_text} {spam_text * 600_000}"}), model
    )
    assert scored_df.select("score").first().score < 0.1
