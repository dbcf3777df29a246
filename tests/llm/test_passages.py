"""Tests for substring deduplication: removing passages that occur in an earlier document."""

import hashlib
import random

import numpy as np
import pytest

from stopwise.llm import passages, queries
from stopwise.llm.passages import remove_repeated_passages
from stopwise.llm.words import TokenizedTexts
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    generate_words,
    table,
    with_conflicting_columns,
)


def test_substring_dedup_matches_reference(spark, texts, corpus_dir):
    result_df = queries.substring_dedup(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = {
        doc_id: {
            "n_words": len(plain.words(texts[doc_id])),
            "n_removed": len(plain.words(texts[doc_id])) - len(retained_words),
            "kept_sha256": hashlib.sha256(
                " ".join(retained_words).encode()
            ).hexdigest(),
        }
        for doc_id, retained_words in plain.remove_duplicate_spans(texts).items()
    }
    assert index_by_id(result_df.drop("removed_spans")) == expected


@pytest.mark.parametrize("window", [2, 13])
def test_handles_frequent_passages_and_small_vocabularies(
    spark, as_on_a_cluster, window
):
    rng = random.Random(1)
    passage = generate_words(0, 60)
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 400):
        words = generate_words(
            doc_id + 1000, rng.randrange(80), rng.choice([2, 100_000])
        )
        pos = rng.randrange(len(words) + 1)
        words[pos:pos] = passage[rng.randrange(30) : rng.randrange(61)]
        texts[doc_id] = "".join(
            word + rng.choice([" ", " ", "\n", " \t "]) for word in words
        )
    deduplicated = index_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), window, bucket_bytes=20_000
        )
    )
    actual = {doc_id: plain.words(row["text"]) for doc_id, row in deduplicated.items()}
    assert actual == plain.remove_duplicate_spans(texts, window)


def test_handles_whitespace_duplicates_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\n\na b  c\ny a b"),
        (2, "x\n\na b  c\ny a b"),
        (3, "a b c"),
        (3, "start a b c \n"),
        (4, " a b c "),
        (5, None),
        (None, "a b c"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "spans_of"
    )
    deduplicated = index_by_id(remove_repeated_passages(docs_df, window=3))
    assert {
        doc_id: (row["text"], row["n_words"]) for doc_id, row in deduplicated.items()
    } == {
        1: ("a b c a b c", 6),
        2: ("x\n\ny a b", 7),
        3: ("start", 4),
        4: ("", 3),
        5: (None, 0),
        None: ("a b c", 3),
    }
    assert deduplicated[2]["removed_spans"] == [{"start": 1, "end": 4}]
    assert {
        row[name]
        for row in deduplicated.values()
        for name in ("spans", "spans_of", "a.b")
    } == {"mine"}


def test_handles_empty_input(spark):
    assert records(remove_repeated_passages(make_documents_df(spark, []))) == []


def test_partitioner_colocates_adjacent_windows_and_spreads_skewed_minimisers(spark):
    texts = {
        n: " ".join(
            generate_words(n, 6) + generate_words(0, 9) + generate_words(n + 5000, 7)
        )
        for n in range(1, 2000)
    }
    partitioner = passages._SlotPartitioner(13, 64)
    tokenized = TokenizedTexts.of(table(texts)["text"].combine_chunks())

    def compute_max_slot_share(skewed_slots: np.ndarray) -> float:
        _, counts, _, slots = partitioner.runs(tokenized, skewed_slots)
        return np.bincount(slots, counts).max() / counts.sum()

    assert compute_max_slot_share(np.array([])) > 10 / partitioner.slots
    assert (
        compute_max_slot_share(
            passages._find_skewed_slots(make_documents_df(spark, texts), partitioner)
        )
        < 0.04
    )

    long_doc = TokenizedTexts.of(
        table({0: " ".join(generate_words(1, 10_000))})["text"].combine_chunks()
    )
    assert partitioner.runs(long_doc, np.array([]))[1].sum() < 3.2 * 10_000
