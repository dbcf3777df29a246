"""Test that each pipeline stage applies its results and passes all remaining rows downstream."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from stopwise.llm import queries
from stopwise.scratch import materialize
from tests.builders import read_rows
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import index_by_id, with_conflicting_columns
from tests.llm.test_packing import assert_packed

parametrize_stages = pytest.mark.parametrize(
    "name", [name for name, _ in corpus_pipeline.STAGES]
)


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents")
    input_docs = index_by_id(docs)
    rule_results = index_by_id(queries.quality_rules(spark, small_data))
    predictions = index_by_id(queries.quality_classifier(spark, small_data))
    filtered_texts = {
        n: input_docs[n]["text"]
        for n in input_docs
        if rule_results[n]["kept"] and predictions[n]["predicted"]
    }
    deduped_texts = {
        n: filtered_texts[n]
        for n, (_, group, _) in plain.jaccard_groups(filtered_texts).items()
        if n == group
    }
    assert (
        len(input_docs) > len(filtered_texts) > len(deduped_texts) > len(input_docs) / 2
    )

    deduped_df = docs.filter(col("doc_id").isin(*deduped_texts))
    cleaned = index_by_id(
        corpus_pipeline.substring_dedup(spark, deduped_df, small_data)
    )
    assert {
        n: plain.words(row["text"]) for n, row in cleaned.items()
    } == plain.remove_duplicate_spans(deduped_texts)
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned.values())
    assert sum(row == input_docs[n] for n, row in cleaned.items()) > len(cleaned) / 2

    packed_rows = records(corpus_pipeline.run(spark, small_data))
    assert_packed(
        packed_rows, {n: row["text"] for n, row in cleaned.items()}, 1, "sequence_id"
    )


@parametrize_stages
def test_stage_handles_duplicates_nulls_and_conflicting_columns(
    spark, small_data, name
):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(small_data, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_rows(small_data, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    text = max(texts, key=len)
    rows = [(1, text), (1, text), (2, text), (3, None), (4, ""), (None, text)]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs = materialize(
        with_conflicting_columns(
            docs, "kept", "score", "n_words", "n_removed", "component_id"
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_data)
    assert sorted(
        (row["doc_id"] for row in records(result) if not row.get("start")), key=str
    ) == {
        "quality_rules": [1, 1, 2, None],
        "quality_classifier": [1, 1, 2, None],
        "near_duplicates": [1, 3, 4, None],
    }.get(
        name, [1, 2, 3, 4, None]
    )
    if name != "packing":
        assert result.dtypes == docs.dtypes


@parametrize_stages
def test_stage_handles_empty_input(spark, small_data, name):
    docs = queries.read_table(spark, small_data, "documents").limit(0)
    assert records(dict(corpus_pipeline.STAGES)[name](spark, docs, small_data)) == []
