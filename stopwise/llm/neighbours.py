"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is represented as a bag of hashed terms: words, word shapes and word-shape bigrams. Latent
semantic analysis (LSA), fitted on a bounded sample of labelled texts, reduces these to a few dozen
dimensions. The sample's vectors are broadcast, and documents are compared with all of them in
batches by exact cosine similarity. The score is the similarity-weighted mean of the nearest labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col

from stopwise.llm.arrays import splitmix64
from stopwise.llm.frames import (
    Batches,
    Columns,
    annotate_docs,
    bounded_sample,
    select_id_and_text,
    map_columns,
    ensure_min_parallelism,
)
from stopwise.llm.words import (
    TokenizedTexts,
    to_bytes_list,
    hash_ngrams,
    split_batches_by_text_size,
)

_WORD_TERMS = 1024
_SHAPE_TERMS = 512
_PAIR_TERMS = 512
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _PAIR_TERMS
# Character classes used in word shapes. Lowercase letters and non-ASCII bytes are class 0.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_MAX_PRODUCTS_PER_BATCH = 1 << 19
_EPSILON = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A fitted k-NN model. `projection` maps term weights into the latent space of `examples`."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, dimensions: int = 48
) -> NeighbourModel:
    """Fit a model on the documents that have a `label` of 0 or 1 in `labels`, joined on `doc_id`.

    At most `max_examples` documents are sampled by id hash, which bounds both the model size and
    the data collected to the driver. Null ids, other label values and texts without words are
    ignored. Duplicate ids use the mean label and the greatest text.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("double")
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(texts, "doc_id", "left_semi"), "doc_id", max_examples
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    features = map_columns(
        examples, _weigh, "doc_id long, label double, weights binary"
    )
    sample = features.toArrow().sort_by("doc_id")
    weights = np.frombuffer(b"".join(to_bytes_list(sample["weights"])), np.float16)
    return _fit_lsa(
        weights.reshape(-1, _NUM_TERMS), sample["label"].to_numpy(), dimensions
    )


def score_by_neighbours(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 40, sharpness: float = 4.0
) -> DataFrame:
    """Add a `score` in [0, 1], based only on the text. Higher means label 1 is more likely.

    The score is the weighted mean label of the nearest `neighbours` examples, including ties. Each
    weight is the cosine similarity raised to the power of `sharpness`. The `similarity` column
    holds the highest cosine similarity.

    Null text or text without words scores 0. Text with no similar example falls back to the mean
    training label, or 0.5 if the model has no examples. Text is never truncated. Rows are scored
    independently without deduplication, and existing columns with the same names are overwritten.
    Rows are not shuffled.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    score_kwargs = {
        "model": broadcast_model,
        "neighbours": neighbours,
        "sharpness": sharpness,
    }
    return annotate_docs(
        ensure_min_parallelism(docs),
        _score,
        "score double, similarity double",
        **score_kwargs,
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's frequency, normalized by the text's word count."""
    words = TokenizedTexts.of(texts)
    hashes, text_ids = words.hashes(), words.owners()
    byte_to_class = np.zeros(256, dtype=np.int64)
    for class_id, chars in enumerate(_CHAR_CLASSES, 1):
        byte_to_class[list(chars)] = class_id

    is_same_text = text_ids[1:] == text_ids[:-1]
    shapes = np.frexp(np.minimum(words.ends - words.starts, 32))[1].astype(np.int64)
    shapes[1:] += 8 * (is_same_text & (hashes[1:] == hashes[:-1]))
    text_bytes = np.frombuffer(words.data, np.uint8)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = 8 * shapes + byte_to_class[text_bytes[positions]]
    shapes = splitmix64(shapes)

    def count_terms(
        term_hashes: np.ndarray, row_indices: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        flat_indices = row_indices * num_buckets + (
            term_hashes & np.uint64(num_buckets - 1)
        ).view(np.int64)
        counts = np.bincount(flat_indices, minlength=len(texts) * num_buckets)
        return counts.astype(np.float32).reshape(-1, num_buckets)

    term_counts = [
        count_terms(hashes, text_ids, _WORD_TERMS),
        count_terms(shapes, text_ids, _SHAPE_TERMS),
        count_terms(
            hash_ngrams(shapes, 2)[is_same_text],
            text_ids[1:][is_same_text],
            _PAIR_TERMS,
        ),
    ]
    weights = np.hstack(term_counts)
    weights /= np.maximum(words.counts(), 1)[:, None]
    return np.sqrt(weights, out=weights)


def latent_vectors(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return _l2_normalize(weights @ projection)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _weigh(batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches_by_text_size(batches):
        weights = term_weights(chunk["text"]).astype(np.float16)
        has_words = weights.any(axis=1)
        yield {
            "doc_id": chunk["doc_id"].filter(has_words),
            "label": chunk["label"].filter(has_words),
            "weights": [row.tobytes() for row in weights[has_words]],
        }


def _fit_lsa(
    weights: np.ndarray, labels: np.ndarray, dimensions: int
) -> NeighbourModel:
    """Fit LSA, finding the TF-IDF matrix's top right singular vectors by subspace iteration."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = np.multiply(weights, idf, dtype=np.float32)
    tfidf /= np.sqrt(np.einsum("ij,ij->i", tfidf, tfidf))[:, None]
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, dimensions + 16), dtype=np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis)).Q
    reduced = tfidf @ basis
    components = np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, ::-1]
    components = components[:, : min(dimensions, len(weights))].astype(np.float64)
    return NeighbourModel(
        idf[:, None] * (basis @ components), _l2_normalize(reduced @ components), labels
    )


def _score(
    chunks: Batches, model: Broadcast, neighbours: int, sharpness: float
) -> Iterator[Columns]:
    knn_model = NeighbourModel(**model.value)
    num_examples = len(knn_model.labels)
    k = min(neighbours, num_examples)
    batch_size = _MAX_PRODUCTS_PER_BATCH // (num_examples + 1) + 1
    for chunk in chunks:
        weights = term_weights(chunk["text"])
        vectors = latent_vectors(weights, knn_model.projection)
        scores = weights.any(axis=1) * (
            knn_model.labels.mean() if num_examples else 0.5
        )
        max_similarity = np.zeros(len(chunk))
        for start in range(0, len(chunk) if num_examples else 0, batch_size):
            batch = slice(start, start + batch_size)
            similarities = vectors[batch] @ knn_model.examples.T
            top_k = np.partition(similarities, -k, axis=1)[:, -k:]
            row_indices, neighbour_indices = np.nonzero(
                similarities > np.maximum(top_k[:, :1] - _EPSILON, 0)
            )
            vote_weights = similarities[row_indices, neighbour_indices] ** sharpness
            total_weight = np.bincount(row_indices, vote_weights, len(similarities))
            positive_weight = np.bincount(
                row_indices,
                vote_weights * knn_model.labels[neighbour_indices],
                len(similarities),
            )
            np.divide(
                positive_weight, total_weight, out=scores[batch], where=total_weight > 0
            )
            max_similarity[batch] = top_k.max(axis=1)
        yield {"score": scores.round(9), "similarity": max_similarity.round(9)}
