"""Small array helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard

from stopwise.operators.components import find_min_roots

T = TypeVar("T")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers in each run. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[bounds])


def find_equal_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which no key changes."""
    opens = np.ones(len(keys[0]), dtype=bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the step and the constants of SplitMix64."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def find_duplicate_candidates(hashes: np.ndarray) -> np.ndarray:
    """The places of all hashes that occur more than once, and of a very few others.

    The low bits make room for the place, since a plain sort is many times faster than an indirect
    one. The places of equal hashes come out in ascending order.
    """
    bits = np.uint64(len(hashes).bit_length())
    keyed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    like_next = np.append((keyed[1:] ^ keyed[:-1]) >> bits == 0, False)[: len(keyed)]
    chosen = keyed[like_next | np.roll(like_next, 1)]
    return (chosen - (chosen >> bits << bits)).astype(np.int64)


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as `a[i]`-`b[i]` do: each node to its group's lowest."""
    nodes, ends = np.unique(np.column_stack([a, b]), return_inverse=True)
    root = find_min_roots(ends.reshape(-1, 2), len(nodes))
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """The offsets and lengths of consecutive slices whose sizes add up to about `limit`."""
    return zip(*find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit))


def batch_by_size(
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Collect consecutive items until their sizes reach `limit`."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += size(item)
        if total >= limit:
            yield held
            held, total = [], 0
    if held:
        yield held


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Cut batches that are sorted by the numeric `keys` into one stream for each key."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, length in zip(*find_equal_runs(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, length
                )

    for _, group in groupby(pieces(), key=itemgetter(0)):
        yield map(itemgetter(1), group)


def compress_records(records: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Each run of records as one compressed value, which shuffles at a fraction of their size."""
    tuning = zstandard.ZstdCompressionParameters.from_level(1, min_match=6, hash_log=16)
    compress = zstandard.ZstdCompressor(compression_params=tuning).compress
    data = memoryview(records.view(np.uint8))
    return [
        compress(data[a:b]) for a, b in pairwise((bounds * records.itemsize).tolist())
    ]


def decompress_records(packed: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    """The records of all these parcels."""
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, packed)), kind
    )
