"""Balanced sequence packing using the Karmarkar-Karp largest differencing method.

Documents are split into pieces, which are bin-packed into context windows. Each piece starts as its
own partial solution, with the piece in one window and all other windows empty. The two most
imbalanced solutions are merged repeatedly, pairing the fullest windows of one with the emptiest of
the other so that their imbalances cancel out. A window that still exceeds the capacity is
rebalanced with one of the emptiest windows. If that does not halve its overflow, it is split in
two, which adds a window.
"""

from __future__ import annotations

import heapq
import os
from bisect import insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
    segment_sums,
)
from stopwise.llm.frames import Batches, Columns, map_columns
from stopwise.llm.pools import Piece, shuffle_into_groups, iter_pools
from stopwise.llm.vocabularies import Encoder
from stopwise.llm.words import from_byte_buffer

# (total token count, indices of the pieces in the window)
Window = tuple[int, list[int]]

# Packing starts with one spare window per this many required windows.
_SLACK_DIVISOR = 200
_MAX_PARTNERS = 64
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, n_padding long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str | os.PathLike = "byte_bpe_50k.json",
    length: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_padding: int | None = None,
    group_docs: int = 2000,
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, returning one row per sequence.

    Each document is tokenized, terminated with `end_id` and split into pieces every `length`
    tokens. Pieces stay intact unless a sequence would need more than `max_padding` padding tokens
    (default `length // 32`), in which case the emptiest sequences are split up to fill the gaps.

    `ids` holds the token ids as little-endian uint32, padded to `length` with `n_padding` copies of
    `pad_id` unless `n_tokens` is a power of two. Each entry in `pieces` gives a token range
    (`start`, `length`) in a document of `doc_tokens` tokens, and its `offset` in the sequence.
    Documents are shuffled once and packed in groups of about `group_docs`. The result is
    independent of input order and partitioning. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just `end_id`. Pieces of equal length are ordered by id. Rows
    are deduplicated by id, keeping the greatest text, and rows with a null id are packed with a
    null `doc_id`. Empty input returns no rows. Other columns are ignored.
    """
    if length < 1 or (max_padding or 0) < 0:
        raise ValueError(
            "a sequence has at least one token, and padding is not negative"
        )
    min_tokens = length - (length // 32 if max_padding is None else max_padding)
    pack_kwargs = {
        "length": length,
        "least": min_tokens,
        "end_id": end_id,
        "pad_id": pad_id,
    }
    grouped_docs = shuffle_into_groups(docs, group_docs)
    return map_columns(
        grouped_docs,
        _pack,
        _SEQUENCE_SCHEMA,
        encoder=Encoder.load(tokenizer),
        **pack_kwargs,
    )


def pack_balanced_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return piece indices for each window, aiming for the fewest windows within `capacity`."""
    min_windows = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    windows = largest_differencing(
        lengths, range(len(lengths)), min_windows + min_windows // _SLACK_DIVISOR
    )
    while windows and windows[-1][0] > capacity:
        load, overfull_pieces = windows.pop()
        for position, (_, candidate_pieces) in enumerate(windows[:_MAX_PARTNERS]):
            rebalanced = largest_differencing(
                lengths, overfull_pieces + candidate_pieces, 2
            )
            if 2 * (rebalanced[-1][0] - capacity) <= load - capacity:
                del windows[position]
                break
        else:
            rebalanced = largest_differencing(lengths, overfull_pieces, 2)
        for window in rebalanced:
            insort(windows, window)
    return [piece_indices for _, piece_indices in windows]


def largest_differencing(
    lengths: Sequence[int], piece_indices: Iterable[int], num_windows: int
) -> list[Window]:
    """Partition pieces with Karmarkar-Karp and return the non-empty windows by ascending load."""
    heap = [(-lengths[i], i, [(lengths[i], [i])]) for i in piece_indices]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, larger = heapq.heappop(heap)
        smaller = heap[0][2]
        if len(smaller) > len(larger):
            larger, smaller = smaller, larger
        # Each side's fullest windows take the other's empty slots; the rest are merged pairwise.
        if (num_pairs := len(larger) + len(smaller) - num_windows) > 0:
            window_pairs = zip(reversed(larger[:num_pairs]), smaller)
            smaller[:num_pairs] = [(a[0] + b[0], a[1] + b[1]) for a, b in window_pairs]
            del larger[:num_pairs]
        for window in smaller:
            insort(larger, window)
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heapreplace(heap, (min_load - larger[-1][0], tiebreaker, larger))
    return heap[0][2] if heap else []


def _pack(
    batches: Batches,
    encoder: Encoder,
    length: int,
    least: int,
    end_id: int,
    pad_id: int,
) -> Iterator[Columns]:
    sequence_counts: Counter[int] = Counter()
    for pool in iter_pools(batches, encoder, length, end_id):
        short_pieces = [piece for piece in pool if len(piece.ids) < length]
        packed_indices = pack_balanced_windows(
            [len(piece.ids) for piece in short_pieces], length
        )
        windows = [[piece] for piece in pool if len(piece.ids) == length]
        windows += _top_up_windows(
            [[short_pieces[i] for i in window] for window in packed_indices],
            length,
            least,
        )
        group_id = pool[0].group
        sequence_ids = (
            (group_id << 32) + sequence_counts[group_id] + np.arange(len(windows))
        )
        sequence_counts[group_id] += len(windows)
        yield {"sequence_id": sequence_ids, **_build_sequences(windows, length, pad_id)}


def _top_up_windows(
    windows: list[list[Piece]], capacity: int, least: int
) -> list[list[Piece]]:
    """Move tokens from the emptiest window to the next until at most one is below `least` tokens.

    `windows` must be sorted by ascending token count.
    """

    def count_tokens(window: list[Piece]) -> int:
        return sum(len(piece.ids) for piece in window)

    filled = [window for window in windows if count_tokens(window) >= least]
    underfilled = deque(window for window in windows if count_tokens(window) < least)
    while len(underfilled) > 1:
        source, target = underfilled[0], underfilled[1]
        piece, free_space = source.pop(), capacity - count_tokens(target)
        target.append(piece._replace(ids=piece.ids[:free_space]))
        if len(piece.ids) > free_space:
            source.append(
                piece._replace(
                    start=piece.start + free_space, ids=piece.ids[free_space:]
                )
            )
        if count_tokens(target) >= least:
            filled.append(target)
            del underfilled[1]
        if not source:
            underfilled.popleft()
    return [*filled, *underfilled]


def _build_sequences(windows: list[list[Piece]], length: int, pad_id: int) -> Columns:
    pieces = [piece for window in windows for piece in window]
    piece_counts = [len(window) for window in windows]
    piece_lengths = np.array([len(piece.ids) for piece in pieces])
    window_bounds = lengths_to_offsets(piece_counts)
    token_counts = segment_sums(piece_lengths, window_bounds)
    padded_lengths = np.where(token_counts & (token_counts - 1), length, token_counts)
    offsets = lengths_to_offsets(piece_lengths)[:-1] - np.repeat(
        lengths_to_offsets(token_counts)[:-1], piece_counts
    )

    token_ids = np.full(padded_lengths.sum(), pad_id, dtype="<u4")
    for piece, position in zip(
        pieces,
        offsets + np.repeat(lengths_to_offsets(padded_lengths)[:-1], piece_counts),
    ):
        token_ids[position : position + len(piece.ids)] = piece.ids
    piece_structs = to_struct_array(
        doc_id=pa.array([piece.doc_id for piece in pieces], pa.int64()),
        start=[piece.start for piece in pieces],
        length=piece_lengths,
        doc_tokens=[piece.doc_tokens for piece in pieces],
        offset=offsets,
    )
    return {
        "n_tokens": token_counts,
        "n_padding": padded_lengths - token_counts,
        "ids": from_byte_buffer(
            token_ids.view(np.uint8),
            token_ids.itemsize * lengths_to_offsets(padded_lengths),
        ),
        "pieces": to_list_array(piece_structs, window_bounds),
    }
