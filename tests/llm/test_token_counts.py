"""Test that token counts and IDs match the `tokenizers` library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from stopwise.llm import queries, token_counts
from stopwise.llm.token_counts import count_tokens
from stopwise.llm.vocabularies import (
    Encoder,
    resolve_vocabulary_path,
    find_whole_tokens,
)
from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    with_conflicting_columns,
)

parametrize_tokenizer_files = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


def encode_with_reference_tokenizer(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_fuzz_strings() -> list[str]:
    """Generate strings from characters tokenizers often disagree on and a broad Unicode sample."""
    rng = random.Random(0)
    whitespace = "    \n\n\t\r\u00a0\u0085\u2003\u3000\u180e\x1c"
    fragments = [*whitespace, *"aAsΣ'1.\u0301é語", "ll", "<|endoftext|>"]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x20000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    short_strings = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ]
    return short_strings + [
        f"a{character}s 1{character}2 {character}" for character in unicode_chars[::5]
    ]


def test_query_token_counts_match_reference(spark, texts, corpus_dir):
    result = queries.token_counts(spark, corpus_dir)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    encoded = encode_with_reference_tokenizer("word_bpe_49k.json", texts.values())
    expected = {
        doc_id: [len((text or "").encode()), len(ids), len(ids) > 2048]
        for (doc_id, text), ids in zip(texts.items(), encoded)
    }
    assert {
        doc_id: list(row.values())[:3] for doc_id, row in index_by_id(result).items()
    } == expected


@parametrize_tokenizer_files
def test_counts_and_ids_match_reference_on_fuzzed_text(name):
    texts = [*generate_fuzz_strings(), *filter(None, EDGE_CASE_TEXTS)]
    expected = encode_with_reference_tokenizer(name, texts)
    counts = token_counts._TokenCounter.load(name).count(pa.array(texts))
    assert counts["n_tokens"].tolist() == [len(ids) for ids in expected]
    encoder = Encoder.load(name)
    assert bool(encoder.ranks) == name.startswith("byte")
    assert [encoder(text.encode()).tolist() for text in texts] == expected


@pytest.mark.parametrize(
    "text", [" " * 450_000 + "x", "ab" * 200_000, "x " * 300_000], ids=len
)
def test_ids_match_reference_on_long_repetitive_text(text):
    name = "byte_bpe_50k.json"
    assert [
        Encoder.load(name)(text.encode()).tolist()
    ] == encode_with_reference_tokenizer(name, [text])


def test_vocab_entry_unreachable_by_merges_is_not_a_whole_token(tmp_path):
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_whole_tokens(tokenizer) == vocab.keys() - {"abc"}

    tokenizer.save(path := str(tmp_path / "tiny.json"))
    counts = token_counts._TokenCounter.load(path).count(pa.array(["abc ab"]))
    assert (counts["n_tokens"][0], counts["n_whole_tokens"][0]) == (3, 1)

    tokenizer.normalizer = normalizers.Prepend("c")
    tokenizer.save(path)
    with pytest.raises(ValueError, match="independently"):
        token_counts._TokenCounter.load(path)


def test_count_tokens_preserves_rows_and_extra_columns(spark):
    rows = [(1, "the cat"), (1, "the cat"), (None, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "n_tokens")
    actual = (
        count_tokens(docs).select("n_tokens", "n_whole_tokens", "annotations").collect()
    )
    assert sorted(actual) == [(0, 0, "mine"), (2, 2, "mine"), (2, 2, "mine")]
    assert records(count_tokens(docs.limit(0))) == []
