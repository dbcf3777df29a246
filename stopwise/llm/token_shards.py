"""Binary shards of token ids that a training loop can memory-map.

Document pieces are bin-packed with best-fit decreasing: longest first, each into the row with the
least free space that still fits it. A segment tree indexed by free space finds that row in time
logarithmic in the row length, regardless of the number of rows (Ding et al., "Fewer truncations
improve language modeling", 2024).

Each shard consists of three NumPy files in the `shards` directory:

- `<shard>.ids.npy`: the token id matrix, one row per sequence, stored as 16-bit when the ids fit;
- `<shard>.cu_seqlens.npy`: the cumulative segment lengths in row-major order, as expected by
  variable-length attention. Trailing padding in a row also counts as a segment;
- `<shard>.resets.npy`: one bit per token, set where the position id resets to 0.

The sibling Parquet table `index` maps each segment to its document and token range. It is committed
last, so a readable index means the output is complete.
"""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stopwise.files import Location
from stopwise.llm.arrays import group_batches_by_key
from stopwise.llm.frames import Batches, Columns, map_columns
from stopwise.llm.pools import shuffle_into_groups, iter_pools
from stopwise.llm.vocabularies import Encoder
from stopwise.sinks.whole_files import SharedFolder

_INDEX_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "shard long, segment long, row long, offset long"
)


def write_token_shards(
    docs: DataFrame,
    folder: str | os.PathLike,
    tokenizer: str | os.PathLike = "byte_bpe_50k.json",
    length: int = 2048,
    end_id: int | None = None,
    group_docs: int = 2000,
) -> DataFrame:
    """Pack documents into rows of `length` tokens, write them to a new `folder` and return the index.

    Each document is tokenized and terminated with `end_id`, which defaults to the last vocabulary id
    and is also used for padding. Only documents longer than a row are split, every `length` tokens,
    and no tokens are dropped. The index has one row per piece: `length` of the `doc_tokens` tokens in
    `doc_id`, beginning at `start`, are stored as `segment` of `shard`, at `offset` in `row`. A shard
    holds about `group_docs` documents. Its name and contents depend only on the documents, so task
    retries are idempotent. Executors access the folder through Arrow: a shared mount, HDFS, S3 or GCS.

    Null or empty text is encoded as just `end_id`. Equal-length pieces are packed in id order. Rows
    are deduplicated by id, keeping the lexicographically greatest text; rows without an id are written
    with a null id. Empty input produces an empty index. Other columns are ignored.
    """
    if length < 1:
        raise ValueError("a row has at least one token")
    spark = docs.sparkSession
    encoder = Encoder.load(tokenizer)
    output_dir = Location(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    index = map_columns(
        shuffle_into_groups(docs, group_docs),
        _write_shards,
        _INDEX_SCHEMA,
        folder=str((output_dir / "shards").make_folder()),
        encoder=encoder,
        length=length,
        end_id=encoder.size - 1 if end_id is None else end_id,
    )
    index.write.parquet(str(output_dir / "index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_segments(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Return the index with each piece's `ids` read from the shards as little-endian uint32 bytes."""
    index = read_index(spark, folder).sortWithinPartitions("shard")
    shards_dir = str(Location(spark, folder) / "shards")
    return map_columns(
        index, _read_shards, f"{_INDEX_SCHEMA}, ids binary", folder=shards_dir
    )


def position_ids(resets: np.ndarray, length: int) -> np.ndarray:
    """Compute each token's position within its segment from rows of a `resets` file, for training."""
    positions = np.arange(length)
    is_segment_start = np.unpackbits(resets, axis=-1, count=length)
    return positions - np.maximum.accumulate(is_segment_start * positions, axis=-1)


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces into rows of size `capacity` and return each piece's row and offset."""
    placements = [(0, 0)] * len(lengths)
    tree, num_rows = _FreeSpaceTree(capacity), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if (best_fit := tree.take(lengths[i])) is None:
            best_fit = (num_rows, capacity)
            num_rows = num_rows + 1
        row, free_space = best_fit
        placements[i] = (row, capacity - free_space)
        if free_space > lengths[i]:
            tree.put(row, free_space - lengths[i])
    rows, offsets = np.array(placements, dtype=np.int64).reshape(-1, 2).T
    return rows, offsets


class _FreeSpaceTree:
    """Segment tree of rows keyed by free space. Each node holds the largest key in use in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << (capacity - 1).bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def put(self, row: int, free_space: int) -> None:
        self._rows.setdefault(free_space, []).append(row)
        self._refresh(free_space)

    def take(self, min_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting row and return it with its free space, or None if no row fits."""
        subtree_max, node = self._greatest, 1
        if subtree_max[node] < min_space:
            return None
        while node < self._leaves:
            node = 2 * node + (subtree_max[2 * node] < min_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        subtree_max = self._greatest
        node = self._leaves + free_space
        value = free_space if self._rows[free_space] else 0
        while node and subtree_max[node] != value:
            subtree_max[node] = value
            value = max(value, subtree_max[node ^ 1])
            node = node // 2


def _file_name(shard: int, array_name: str) -> str:
    return f"{shard:015d}.{array_name}.npy"


def _write_shards(
    batches: Batches, folder: str, encoder: Encoder, length: int, end_id: int
) -> Iterator[Columns]:
    shards_dir = SharedFolder(folder)
    shard_counts = Counter()
    dtype = "<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4"
    for pool in iter_pools(batches, encoder, length, end_id):
        group = pool[0].group
        shard = group * 1_000_000 + shard_counts[group]
        shard_counts[group] += 1

        lengths = [len(piece.ids) for piece in pool]
        rows, offsets = best_fit_decreasing(lengths, length)
        ids = np.full((rows.max() + 1, length), end_id, dtype=dtype)
        for piece, row, offset in zip(pool, rows.tolist(), offsets.tolist()):
            ids[row, offset : offset + len(piece.ids)] = piece.ids
        starts = rows * length + offsets
        cu_seqlens = np.unique(np.concatenate([starts, starts + lengths, [ids.size]]))
        resets = np.zeros(ids.shape, dtype=bool)
        resets.flat[cu_seqlens[:-1]] = True

        arrays = {
            "ids": ids,
            "cu_seqlens": cu_seqlens.astype("<i4"),
            "resets": np.packbits(resets, 1),
        }
        for array_name, values in arrays.items():
            with shards_dir.create(_file_name(shard, array_name)) as stream:
                np.save(stream, values)
        yield {
            "doc_id": [piece.doc_id for piece in pool],
            "start": [piece.start for piece in pool],
            "length": lengths,
            "doc_tokens": [piece.doc_tokens for piece in pool],
            "shard": np.full(len(pool), shard),
            "segment": np.searchsorted(cu_seqlens, starts),
            "row": rows,
            "offset": offsets,
        }


def _read_shards(batches: Batches, folder: str) -> Iterator[Columns]:
    shards_dir = SharedFolder(folder)
    for group in group_batches_by_key(batches, "shard"):
        shard_batches = list(group)
        shard = shard_batches[0]["shard"][0].as_py()
        file_names = (
            _file_name(shard, array_name) for array_name in ("ids", "cu_seqlens")
        )
        matrix, cu_seqlens = (
            np.load(io.BytesIO(shards_dir.read(name))) for name in file_names
        )
        ids = matrix.ravel().astype("<u4")
        for batch in shard_batches:
            pieces = [
                ids[cu_seqlens[n] : cu_seqlens[n + 1]].tobytes()
                for n in batch["segment"].to_numpy()
            ]
            yield dict(zip(batch.column_names, batch.columns)) | {"ids": pieces}
