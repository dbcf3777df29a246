"""Tests for detecting license names and notices."""

import random

import pytest

from stopwise.llm import queries
from stopwise.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, Template
from stopwise.llm.licenses import scan_licenses
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import (
    index_by_id,
    make_documents_df,
    apply_random_edits,
    table,
    with_conflicting_columns,
    write_tables,
)


def min_edit_distance(words: list[str], template: list[str]) -> int:
    costs = [0] * (len(words) + 1)
    for template_word in template:
        next_costs = [costs[0] + 1]
        for pos, word in enumerate(words):
            next_costs.append(
                min(
                    costs[pos] + (word != template_word),
                    costs[pos + 1] + 1,
                    next_costs[-1] + 1,
                )
            )
        costs = next_costs
    return min(costs)


def test_license_scan_finds_all_occurrences_of_family_names(spark, texts, tmp_path):
    rng = random.Random(0)
    fragments = "GNU general public,License license apache MIT cc CC by- by licenseé ésmit _ 2".split()
    fragments += ["gnu\ngeneral public", "\u00a0"]
    random_texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ]
    texts = dict(
        enumerate([*texts.values(), *random_texts, "mit", "license", "cc by " * 5000])
    )
    result_df = queries.license_scan(
        spark, write_tables(tmp_path, documents=table(texts))
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    actual = index_by_id(result_df)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert dict(list(row.items())[:5]) == plain.detect_license_families(
            texts[doc_id]
        )
        labels = row["labels"].split(",")
        assert labels == sorted(set(labels)) and {*row["base_labels"].split(",")} <= {
            "",
            *labels,
        }
        assert row["score"] == bool(row["labels"])


def test_each_template_matches_its_own_text(spark):
    texts = [f"Some words first. {template.text.upper()}" for template in TEMPLATES]
    actual = index_by_id(scan_licenses(make_documents_df(spark, enumerate(texts))))
    for doc_id, template in enumerate(TEMPLATES):
        matches = [
            match
            for match in actual[doc_id]["matches"]
            if match["template"] == template.name
        ]
        assert matches == [
            {"template": template.name, "label": template.label, "start": 3, "score": 1}
        ]


def test_fuzzy_notice_matching_agrees_with_reference_edit_distance(spark):
    rng = random.Random(1)
    notice = NOTICE_TEMPLATES[0]
    words = plain.tokenize_license_text(notice.text)
    texts = [
        " ".join(["x"] * (n % 3) + apply_random_edits(words, n % 12, rng))
        for n in range(400)
    ]
    actual = index_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)), [notice])
    )
    outcomes = set()
    for doc_id, text in enumerate(texts):
        distance = min_edit_distance(text.split(), words)
        within_max_edits = distance <= notice.edits
        has_key_phrases = all(phrase in text for phrase in notice.key_phrases)
        assert actual[doc_id]["score"] == (within_max_edits and has_key_phrases) * (
            1 - distance / len(words)
        )
        assert len(actual[doc_id]["matches"]) == (within_max_edits and has_key_phrases)
        outcomes.add((within_max_edits, has_key_phrases))
    assert len(outcomes) == 4


def test_scan_preserves_input_rows_and_columns(spark):
    rows = [(1, "CC BY-SA"), (1, "CC BY-SA"), (None, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "labels", "matches"
    )
    actual = sorted(
        (row["labels"], row["a.b"]) for row in records(scan_licenses(docs_df))
    )
    assert actual == [
        ("", "mine"),
        ("cc-by,cc-by-sa", "mine"),
        ("cc-by,cc-by-sa", "mine"),
    ]
    assert records(scan_licenses(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    "template",
    [Template("a", "a", "one"), Template("b", "b", "x y", key_phrases=("z",))],
)
def test_rejects_template_that_cannot_be_indexed(spark, template):
    with pytest.raises(ValueError, match=template.name):
        scan_licenses(make_documents_df(spark, []), [template])
