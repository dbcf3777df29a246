"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import numpy as np

TextsById = Mapping[int, str | None]

FAMILY_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(items: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(items[offset:] for offset in range(size))))


def remove_duplicate_spans(texts: TextsById, window: int = 13) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words = words(texts[doc_id])
        windows = ngrams(doc_words, window)
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(windows)
            if ngram in seen
            for n in range(window)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        seen.update(windows)
    return retained_words


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def jaccard_groups(
    texts: TextsById, shingle_size: int = 5, threshold: str = "0.8"
) -> dict[int, tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        doc_words = words(ascii_lower(text))
        shingles[doc_id] = set(ngrams(doc_words, min(shingle_size, len(doc_words))))
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles[doc_id]), component_id, degrees[doc_id])
        for doc_id, component_id in connected_components(shingles, edges).items()
    }


def compute_base_metrics(text: str | None) -> dict:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(doc_words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(doc_words) < 50
        or 100 * len(repeated_positions) > 50 * len(doc_words),
    }


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def detect_license_families(text: str | None) -> dict:
    doc_words = tokenize_license_text(text)
    matches = [
        (pos, label)
        for name, label in FAMILY_NAMES.items()
        for pos, ngram in enumerate(ngrams(doc_words, len(name.split())))
        if " ".join(ngram) == name
    ]
    return {
        "n_words": len(doc_words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def cosine_groups(
    vectors: np.ndarray, threshold: float = 0.95
) -> dict[int, tuple[int, int]]:
    """Return each vector's degree and connected component in the cosine similarity graph."""
    vectors_f64 = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors_f64, axis=1)
    adjacency = vectors_f64 @ vectors_f64.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        range(len(vectors_f64)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return {
        row: (int(adjacency[row].sum()), component_id)
        for row, component_id in components.items()
    }
