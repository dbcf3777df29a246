"""Test the quality rules and the quality classifier. The low-quality samples are synthetic."""

import base64
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from stopwise.llm import queries
from stopwise.llm.fertility import (
    PROSE_THRESHOLDS,
    ProseThresholds,
    apply_quality_rules,
)
from stopwise.llm.neighbours import (
    fit_neighbours,
    latent_vectors,
    score_by_neighbours,
    term_weights,
)
from stopwise.llm.vocabularies import resolve_vocabulary_path
from tests.builders import read_rows
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    with_conflicting_columns,
    write_tables,
)

ENGLISH_TEXT = (
    "The first tram leaves the harbour shortly after five, when the streets are still wet and the "
    "bakers have only just lit their ovens. By seven every seat is taken, mostly by nurses and "
    "pupils who know each other by sight. Nobody talks much until the river, where the light "
    "comes through the windows and someone always looks up from a book."
)
RUSSIAN_TEXT = (
    "Первый трамвай уходит от порта вскоре после пяти, когда улицы ещё мокрые, а пекари только "
    "разожгли печи. К семи все места заняты, в основном медсёстрами и школьниками, которые знают "
    "друг друга в лицо. До самой реки почти никто не разговаривает, но там в окна падает свет, и "
    "кто-нибудь всегда поднимает глаза от книги."
)


def test_quality_metrics_match_reference(spark, texts, corpus_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    result = queries.quality_rules(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes[:8]] == ["bigint"] * 6 + ["boolean"] * 2
    actual = index_by_id(result)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert dict(list(row.items())[:6]) == plain.compute_base_metrics(texts[doc_id])
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )
        ids = [n for word in plain.words(texts[doc_id]) for n in tokenizer.encode(word)]
        entropy = sum(
            n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()
        )
        assert row["token_entropy"] == pytest.approx(entropy)
        assert row["byte_share"] == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / max(len(ids), 1)
        )


def test_rules_assign_expected_rejection_reasons(spark):
    rng = random.Random(0)
    words = ENGLISH_TEXT.split()
    cases = {
        ENGLISH_TEXT: None,
        RUSSIAN_TEXT: None,
        " ".join(words[:50]): None,
        " ".join(words[:49]): "too_short",
        " ".join(words[:45] + words[:15]): None,
        " ".join(words[:44] + words[:15]): "repetitive",
        " ".join(
            base64.b64encode(rng.randbytes(12)).decode() for _ in words
        ): "short_tokens",
        " ".join(
            word + chr(0xE000 + rng.randrange(999)) for word in words
        ): "byte_fallback",
        " | ".join(words): "low_entropy",
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(cases)), "kept", "script"
    )
    actual = index_by_id(apply_quality_rules(docs.withColumn("lang", lit(None))))
    assert [actual[n]["reason"] for n in range(len(cases))] == list(cases.values())
    assert (actual[1]["script"], actual[1]["annotations"]) == ("cyrillic", "mine")


def test_language_specific_thresholds_apply_per_row(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (1, ENGLISH_TEXT, "en"),
        (None, ENGLISH_TEXT, "cy"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    result = apply_quality_rules(
        docs, PROSE_THRESHOLDS | {"latin/cy": ProseThresholds(1, 3, 1, 0)}
    )
    assert Counter(row["reason"] for row in records(result)) == {
        None: 2,
        "long_tokens": 1,
    }
    assert records(apply_quality_rules(docs.limit(0))) == []


def test_thresholds_keep_high_quality_and_reject_most_low_quality_documents(
    spark, medium_data
):
    actual = index_by_id(queries.quality_rules(spark, medium_data))
    labels = [
        r
        for r in read_rows(medium_data, "labels")
        if not actual[r["doc_id"]]["base_failed"]
    ]
    low_quality_kept, high_quality_kept = (
        [actual[r["doc_id"]]["kept"] for r in labels if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.5


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = read_rows(medium_data, "labels")
    held_out_labels = {
        r["doc_id"]: r["quality"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    result = queries.quality_classifier(spark, medium_data)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    actual = index_by_id(result)
    assert {
        r["doc_id"] for r in labels if actual[r["doc_id"]]["held_out"]
    } == held_out_labels.keys()
    assert (
        np.mean(
            [
                actual[doc_id]["predicted"] == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        > 0.95
    )

    flipped_labels = [
        r | {"quality": r["quality"] ^ (r["doc_id"] in held_out_labels)} for r in labels
    ]
    text_only_docs = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    flipped_dir = write_tables(
        tmp_path, documents=text_only_docs, labels=pa.Table.from_pylist(flipped_labels)
    )
    assert index_by_id(queries.quality_classifier(spark, flipped_dir)) == actual


def test_score_is_weighted_vote_of_nearest_neighbours(spark, texts):
    docs = make_documents_df(spark, texts)
    labels = spark.createDataFrame(
        [(n, n % 2) for n in texts], "doc_id long, label int"
    )
    model = fit_neighbours(docs, labels, max_examples=60, dimensions=10)
    assert 50 < len(model.labels) <= 60
    for row in records(score_by_neighbours(docs, model, neighbours=5, sharpness=2)):
        weights = term_weights(pa.array([row["text"]], pa.string()))
        (vector,) = latent_vectors(weights, model.projection)
        similarities = model.examples @ vector
        vote_weights = np.where(
            similarities >= max(np.sort(similarities)[-5] - 1e-9, 0), similarities**2, 0
        )
        expected = (
            np.average(model.labels, weights=vote_weights)
            if plain.words(row["text"])
            else 0
        )
        assert row["score"] == pytest.approx(expected, abs=1e-6)


def test_classifier_handles_duplicate_invalid_and_missing_labels(spark):
    rows = [(1, "a b"), (1, "a b"), (2, None), (3, "c"), (None, "a b")]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "label", "score")
    label_rows = [
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (3, None),
        (3, 7),
        (None, 0),
        (9, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    for training_labels, expected_score in ((labels, 0.75), (labels.limit(0), 0.5)):
        model = fit_neighbours(docs, training_labels)
        scores = sorted(
            row["score"] for row in records(score_by_neighbours(docs, model))
        )
        assert scores == [0, *[expected_score] * 4]
    assert records(score_by_neighbours(docs.limit(0), model)) == []
