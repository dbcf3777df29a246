"""Distributed SentencePiece encoding that parallelizes within a single large document, and decoding.

A long document is split into fixed-size character chunks, regardless of token boundaries. The state
at a chunk boundary is the piece that spans it. Each chunk yields a transfer matrix: the best score
from each entry state to each exit state. Max-plus matrix multiplication is associative, so the
matrices are combined by tree reduction, and a top-down pass resolves the state at every boundary.
Given its entry and exit states, each chunk is then encoded independently. Until the final ids are
concatenated, only a document's small matrices are gathered in one task. Single-chunk documents need
no reduction and are not shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2

from stopwise.llm.arrays import (
    slice_by_size,
    group_batches_by_key,
    list_lengths,
    to_list_array,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    select_id_and_text,
    map_columns,
    deduplicate_by_id,
    ensure_min_parallelism,
)
from stopwise.llm.piece_model import PieceModel, load_piece_model
from stopwise.llm.words import split_batches_by_text_size

_ENCODED_SCHEMA = (
    "doc_id long, n_chunks int, n_tokens long, ids array<int>, round_trip boolean"
)
_CHUNK_SCHEMA = "doc_id long, chunk int, digest string, text string, begin int, end int"
_MATRIX_SCHEMA = (
    "doc_id long, chunk int, entries array<int>, exits array<int>, scores array<double>"
)
_ID_BATCH_SIZE = 1 << 20
_CHUNK_BATCH_SIZE = 64


def encode(
    docs: DataFrame,
    model: str | os.PathLike = "piece_bpe_32k.model",
    chunk_chars: int = 32_768,
) -> DataFrame:
    """Encode each document as a row of `doc_id`, `n_chunks`, `n_tokens`, `ids` and `round_trip`.

    The ids match the `sentencepiece` library's output for the full text, without BOS or EOS tokens.
    The one exception is that a unigram model may break ties between equal-scoring segmentations
    differently in a multi-chunk text. `round_trip` indicates whether decoding the ids reproduces the
    text; it is false when normalization changes the text, e.g. by treating U+2581 as a space.

    Null text is treated as empty and has no ids. Texts are never truncated. Rows are deduplicated by
    id, keeping the lexicographically greatest text; a row with a null id is encoded as a single
    chunk. Empty input returns no rows. Other columns are ignored.
    """
    piece_model = load_piece_model(model)
    if chunk_chars < 2 * piece_model.longest_piece:
        raise ValueError(
            f"a chunk needs at least {2 * piece_model.longest_piece} characters"
        )
    texts = ensure_min_parallelism(deduplicate_by_id(select_id_and_text(docs)))
    texts = texts.withColumn("digest", sha2(coalesce("text", lit("")), 256))
    exceeds_chunk_size = (octet_length("text") > chunk_chars) & (
        F.length("text") > chunk_chars
    )
    needs_chunking = coalesce(
        exceeds_chunk_size & col("doc_id").isNotNull(), lit(False)
    )

    chunk_key = ["doc_id", "chunk"]
    chunks = map_columns(
        texts.filter(needs_chunking),
        _cut,
        _CHUNK_SCHEMA,
        model=piece_model,
        size=chunk_chars,
    )
    chunks = chunks.repartition(*chunk_key)
    matrices = map_columns(
        chunks, _transfer_matrices, _MATRIX_SCHEMA, model=piece_model
    )
    chunk_ranges = map_columns(
        _repartition_by_document(matrices),
        _scan,
        "doc_id long, chunk int, entry int, exit int",
    )
    encoded_chunks = map_columns(
        chunks.join(chunk_ranges, chunk_key, "left"),
        _backtrace,
        "doc_id long, chunk int, digest string, ids array<int>",
        model=piece_model,
    )
    return map_columns(
        texts.filter(~needs_chunking), _encode_whole, _ENCODED_SCHEMA, model=piece_model
    ).union(
        map_columns(
            _repartition_by_document(encoded_chunks),
            _join_chunks,
            _ENCODED_SCHEMA,
            model=piece_model,
        )
    )


def decode(
    encoded: DataFrame, model: str | os.PathLike = "piece_bpe_32k.model"
) -> DataFrame:
    """Decode rows of `doc_id` and `ids` to `doc_id` and `text`, matching the `sentencepiece` library.

    A null or empty list decodes to an empty string. Null or out-of-vocabulary token ids decode as the
    unknown piece. Rows are decoded independently, without deduplication. Other columns are ignored.
    """
    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>"))
    return map_columns(
        ids_df, _decode, "doc_id long, text string", model=load_piece_model(model)
    )


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, given a single initial and final state."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    coarse_path = viterbi_path(
        [*(max_plus_matmul(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, coarse_path, coarse_path[1:]
    ):
        states += [
            entry_state,
            int(np.argmax(left[entry_state] + right[:, exit_state])),
        ]
    return states + coarse_path[len(pairs) :]


def _repartition_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.repartition("doc_id").sortWithinPartitions("doc_id", "chunk")


def _iter_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        pa.concat_batches(list(doc_batches))
        for doc_batches in group_batches_by_key(batches, "doc_id")
    )


def _cut(batches: Batches, model: PieceModel, size: int) -> Iterator[Columns]:
    """Split normalized texts into chunks that overlap by the maximum piece length on each side."""
    overlap = model.longest_piece
    for batch in split_batches_by_text_size(batches):
        ids_and_digests = zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist())
        for (doc_id, digest), text in zip(
            ids_and_digests, model.normalize(batch["text"])
        ):
            chunk_offsets = np.arange(0, max(len(text), 1), size)
            for begins in np.array_split(
                chunk_offsets, -(-len(chunk_offsets) // _CHUNK_BATCH_SIZE)
            ):
                context_starts, ends = np.maximum(begins - overlap, 0), np.minimum(
                    begins + size, len(text)
                )
                yield {
                    "doc_id": [doc_id] * len(begins),
                    "chunk": begins // size,
                    "digest": [digest] * len(begins),
                    "text": [
                        text[start : end + overlap]
                        for start, end in zip(context_starts, ends)
                    ],
                    "begin": begins - context_starts,
                    "end": ends - context_starts,
                }


def _transfer_matrices(batches: Batches, model: PieceModel) -> Iterator[Columns]:
    for batch in split_batches_by_text_size(batches):
        texts, begins, ends = (
            batch[name].to_pylist() for name in ("text", "begin", "end")
        )
        entries, exits = (
            map(model.states, texts, boundaries) for boundaries in (begins, ends)
        )
        yield {
            "doc_id": batch["doc_id"],
            "chunk": batch["chunk"],
            "entries": [[start for start, _ in states] for states in entries],
            "exits": [[start for start, _ in states] for states in exits],
            "scores": list(
                map(np.ravel, map(model.transfer_matrix, texts, begins, ends))
            ),
        }


def _scan(batches: Batches) -> Iterator[Columns]:
    """Yield each chunk's text range between its entry and exit states on the Viterbi path."""
    for document in _iter_documents(batches):
        entries, exits = document["entries"].to_pylist(), document["exits"].to_pylist()
        flat_scores = (scores.values.to_numpy() for scores in document["scores"])
        states = viterbi_path(
            [
                scores.reshape(len(starts), -1)
                for scores, starts in zip(flat_scores, entries)
            ]
        )
        yield {
            "doc_id": document["doc_id"],
            "chunk": document["chunk"],
            "entry": [starts[state] for starts, state in zip(entries, states)],
            "exit": [starts[state] for starts, state in zip(exits, states[1:])],
        }


def _backtrace(batches: Batches, model: PieceModel) -> Iterator[Columns]:
    for batch in split_batches_by_text_size(batches):
        rows = zip(*(batch[name].to_pylist() for name in ("text", "entry", "exit")))
        ids = model.encode([text[start:end] for text, start, end in rows])
        yield {name: batch[name] for name in ("doc_id", "chunk", "digest")} | {
            "ids": ids
        }


def _join_chunks(batches: Batches, model: PieceModel) -> Iterator[Columns]:
    for document in _iter_documents(batches):
        ids = document["ids"].flatten()
        concatenated_ids = to_list_array(ids, np.array([0, len(ids)]))
        yield _build_encoded_columns(
            document.slice(0, 1), concatenated_ids, len(document), model
        )


def _encode_whole(batches: Batches, model: PieceModel) -> Iterator[Columns]:
    for batch in split_batches_by_text_size(batches):
        yield _build_encoded_columns(
            batch, model.encode(model.normalize(batch["text"])), 1, model
        )


def _build_encoded_columns(
    batch: pa.RecordBatch, ids: pa.Array, num_chunks: int, model: PieceModel
) -> Columns:
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in model.decode(ids)]
    return {
        "doc_id": batch["doc_id"],
        "n_chunks": [num_chunks] * len(batch),
        "n_tokens": list_lengths(ids),
        "ids": ids,
        "round_trip": [
            actual == expected
            for actual, expected in zip(digests, batch["digest"].to_pylist())
        ],
    }


def _decode(batches: Batches, model: PieceModel) -> Iterator[Columns]:
    for batch in batches:
        for offset, length in slice_by_size(list_lengths(batch["ids"]), _ID_BATCH_SIZE):
            sub_batch = batch.slice(offset, length)
            yield {
                "doc_id": sub_batch["doc_id"],
                "text": model.decode(sub_batch["ids"]),
            }
