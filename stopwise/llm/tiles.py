"""Pairwise comparisons within arbitrarily large groups, split into tiles that each fit one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    map_from_entries,
    struct,
)

from stopwise.llm.arrays import group_batches_by_key
from stopwise.llm.frames import Batches
from stopwise.operators.keyed import skew_safe_lookup

TILE_KEY = ("cell", "low_block", "high_block")

_STRIDE = 4096


def replicate_to_tiles(
    df: DataFrame, pair_condition: Column, block_load: int
) -> DataFrame:
    """Replicate each row to every tile it belongs to.

    Each row has an `id` and a `load`, and belongs to one of a few numbered `part`s of a `cell`.
    Each part is hash-partitioned into blocks with a load of about `block_load`. A tile is a pair of
    blocks in the same cell, possibly a block with itself, whose `part` and `other_part` satisfy the
    symmetric `pair_condition`. The result adds the `TILE_KEY` columns, plus `in_low` and `in_high`
    to indicate which block contains the row.
    """
    num_blocks = ceil(F.sum("load") / block_load).alias("blocks")
    layout = (
        df.groupBy("cell", "part")
        .agg(num_blocks)
        .groupBy("cell")
        .agg(map_from_entries(collect_list(struct("part", "blocks"))).alias("layout"))
    )
    row_block = expr("shiftleft(bigint(part), 40) + pmod(xxhash64(id), layout[part])")
    other_block = expr("shiftleft(bigint(other_part), 40) + other")
    # Explode a part's blocks in two steps, since the full sequence might not fit in one array.
    stride_starts = expr(f"sequence(0, other_blocks - 1, {_STRIDE})")
    blocks_in_stride = expr(
        f"sequence(stride, least(stride + {_STRIDE}, other_blocks) - 1)"
    )
    return (
        skew_safe_lookup(df, layout, ["cell"], "inner")
        .select("*", explode("layout").alias("other_part", "other_blocks"))
        .filter(pair_condition)
        .withColumn("stride", explode(stride_starts))
        .withColumn("other", explode(blocks_in_stride))
        .select(
            *df.columns,
            least(row_block, other_block).alias("low_block"),
            greatest(row_block, other_block).alias("high_block"),
            (row_block <= other_block).alias("in_low"),
            (row_block >= other_block).alias("in_high"),
        )
    )


def by_tile(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort by tile.

    The explicit partition count prevents AQE coalescing, as byte size understates a tile's cost.
    """
    return df.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(*TILE_KEY)


def iter_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        pa.concat_batches(list(tile_batches))
        for tile_batches in group_batches_by_key(batches, *TILE_KEY)
    )
