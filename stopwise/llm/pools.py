"""Split tokenised documents into pieces and batch them into pools that one task can pack."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod

from stopwise.llm.arrays import batch_by_size, group_batches_by_key
from stopwise.llm.frames import (
    Batches,
    select_id_and_text,
    deduplicate_by_id,
    estimate_num_partitions,
)
from stopwise.llm.vocabularies import Encoder
from stopwise.llm.words import to_bytes_list, split_batches_by_text_size

_GROUPS_PER_TASK = 16
_MAX_POOL_TOKENS = 4 << 20


class Piece(NamedTuple):
    """A slice of a document's token ids, beginning at offset `start`."""

    group: int
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def shuffle_into_groups(docs: DataFrame, docs_per_group: int) -> DataFrame:
    """Shuffle documents into groups of about `docs_per_group`, each sorted within one partition.

    Groups are assigned by a hash of the id, so no source or set of duplicates dominates a group,
    and the assignment is independent of the input partitioning.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    num_groups = max(-(-texts.count() // docs_per_group), 1)
    num_partitions = min(
        num_groups, estimate_num_partitions(texts, num_groups, _GROUPS_PER_TASK)
    )
    doc_hash = expr("if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))")
    return (
        texts.withColumn("group", pmod(doc_hash, num_groups).cast("int"))
        .repartitionById(num_partitions, "group")
        .sortWithinPartitions("group", "doc_id", "text")
    )


def iter_pools(
    batches: Batches, encoder: Encoder, max_length: int, eos_id: int
) -> Iterator[list[Piece]]:
    """Yield pools of pieces of at most `max_length` tokens. A large group yields several pools."""
    for group_batches in group_batches_by_key(batches, "group"):
        pieces = _iter_pieces(group_batches, encoder, max_length, eos_id)
        yield from batch_by_size(pieces, lambda piece: len(piece.ids), _MAX_POOL_TOKENS)


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, max_length: int, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], dtype=np.uint32)
    for chunk in split_batches_by_text_size(batches):
        group = chunk["group"][0].as_py()
        for doc_id, text in zip(
            chunk["doc_id"].to_pylist(), to_bytes_list(chunk["text"])
        ):
            ids = np.concatenate([encoder(text), eos])
            for start in range(0, len(ids), max_length):
                yield Piece(
                    group, doc_id, start, len(ids), ids[start : start + max_length]
                )
