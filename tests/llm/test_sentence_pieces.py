"""Test that chunked encoding produces the same token IDs as SentencePiece on the full text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stopwise.llm import queries
from stopwise.llm.piece_model import load_piece_model
from stopwise.llm.sentence_pieces import viterbi_path, decode, encode
from stopwise.llm.vocabularies import resolve_vocabulary_path
from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    with_conflicting_columns,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_path(MODEL_FILE)))


@pytest.fixture(scope="module")
def unbroken(texts) -> dict[int, str]:
    """Return synthetic texts where tokens span nearly every split point, plus some regular texts."""
    rng = random.Random(2)
    synthetic_texts = [
        "".join(rng.choices(alphabet, k=401))
        for alphabet in ("acgt", "etaoinsr", "ab ", "=-")
    ]
    synthetic_texts += [
        "a" * 161,
        "x" + "-" * 200,
        " " * 130 + "x",
        "the" * 67,
        "i" * 39,
        "i" * 40,
        "i" * 41,
    ]
    regular_texts = [
        (text or "")[:500] for text in [*list(texts.values())[:8], *EDGE_CASE_TEXTS]
    ]
    return dict(enumerate(synthetic_texts + regular_texts))


@pytest.mark.parametrize("count", range(1, 8))
def test_viterbi_path_matches_brute_force(count):
    rng = np.random.default_rng(count)
    state_counts = [1, *rng.integers(1, 4, count - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(state_counts)]

    def score_path(states: tuple) -> float:
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, pairwise(states))
        )

    assert tuple(viterbi_path(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )


def test_query_ids_match_sentencepiece(spark, library, texts, corpus_dir):
    actual = index_by_id(queries.sentencepiece_ids(spark, corpus_dir))
    assert {n: row["ids"] for n, row in actual.items()} == {
        n: library.encode(text or "") for n, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in actual.values()
    )


def test_chunk_boundaries_inside_tokens_do_not_change_ids(
    spark, library, unbroken, as_on_a_cluster
):
    actual = index_by_id(encode(make_documents_df(spark, unbroken), chunk_chars=40))
    assert {n: row["ids"] for n, row in actual.items()} == {
        n: library.encode(text) for n, text in unbroken.items()
    }
    assert actual[0]["n_chunks"] == 11 and all(
        row["round_trip"] for row in actual.values()
    )
    assert (
        min(load_piece_model(MODEL_FILE).transfer_matrix(unbroken[0], 100, 200).shape)
        > 1
    )


def test_unigram_encoding_achieves_optimal_score(spark, unbroken, tmp_path):
    # Build a unigram model from the same vocabulary with random scores.
    model = ModelProto.FromString(resolve_vocabulary_path(MODEL_FILE).read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(16, 160) / 16
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    tokenizer = SentencePieceProcessor(model_file=str(path))

    for doc_id, row in index_by_id(
        encode(make_documents_df(spark, unbroken), path, chunk_chars=40)
    ).items():
        optimal_ids = tokenizer.encode(unbroken[doc_id])
        assert sum(map(tokenizer.get_score, row["ids"])) == sum(
            map(tokenizer.get_score, optimal_ids)
        )
        assert row["round_trip"]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(3)
    id_limits = [4, 300, 32_000]
    id_lists = [
        [rng.randrange(rng.choice(id_limits)) for _ in range(n % 9)] for n in range(600)
    ]
    id_lists += [library.encode(text or "") for text in EDGE_CASE_TEXTS]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 32_000, -5])]
    actual = index_by_id(
        decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    )
    expected = {n: library.decode(ids) if ids else "" for n, ids in enumerate(id_lists)}
    assert {n: row["text"] for n, row in actual.items()} == expected | {
        -1: "",
        -2: " ⁇ " * 3,
    }


def test_encode_handles_duplicates_null_ids_and_round_trip_failures(spark, library):
    long_text = "word " * 30
    rows = [(1, long_text), (1, long_text), (None, long_text), (2, "a▁b")]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "digest")
    actual = index_by_id(encode(docs, chunk_chars=40))
    assert {n: (row["n_chunks"], row["round_trip"]) for n, row in actual.items()} == {
        1: (4, True),
        None: (1, True),
        2: (1, False),
    }
    assert actual[1]["ids"] == actual[None]["ids"] == library.encode(long_text)
    assert records(decode(encode(docs.limit(0)))) == []
