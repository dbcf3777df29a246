"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: two similar sets must share a token in their prefixes (their rarest
tokens), so only documents that share such a token are compared. In each comparison, one side is
stored in a prefix tree and the other probes it. The join runs in two passes to avoid quadratic work
on large clusters of near duplicates:

1. Each document is assigned to a pivot: the document with the highest mean log token frequency
   among those it shares a prefix token with. Documents with the same pivot are hashed into small
   blocks twice, which is enough to connect a dense cluster.
2. Tokens whose documents are already in one connected component are skipped. Every other token is
   assigned to the component with the most documents containing it. Its documents outside that
   component are compared, in tiles, with those inside it and with each other. This pass alone
   guarantees an exact result.

Each tile emits only enough edges to connect its similar documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    struct,
)

from stopwise.llm.arrays import (
    lengths_to_offsets,
    find_equal_runs,
    batch_by_size,
    list_lengths,
    lengths_to_segment_ids,
    spanning_edges,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    PartitionFunc,
    select_id_and_text,
    map_columns,
    deduplicate_by_id,
    estimate_num_partitions,
    unique_column_name,
)
from stopwise.llm.prefix_tree import PrefixTree
from stopwise.llm.shingle_sets import build_shingle_sets
from stopwise.llm.tiles import TILE_KEY, by_tile, iter_tiles, replicate_to_tiles
from stopwise.operators.components import label_components
from stopwise.operators.keyed import skew_safe_lookup
from stopwise.scratch import StagingArea, materialize

_EDGE_SCHEMA = "a long, b long"
_NEIGHBOUR_COUNT_SCHEMA = "id long, partners long"
_PREFIX_SCHEMA = "id long, token long, early boolean, load long, typical double"
# A set's load is its token count plus this constant, so a block's load limits both tokens and sets.
_BASE_LOAD_PER_SET = 1000
_FIRST_PASS_SHARE = 4
_SETS_PER_TASK = 20_000
_EDGE_BATCH_SIZE = 10_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_sets: int = 256,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of `shingle_size` words, or by a single shingle if it has fewer words. Two
    documents are linked if their Jaccard similarity is at least `threshold`, and `component_id` is
    the lowest id in the connected component. `block_sets` is the approximate number of short
    documents per block, and `bucket_bytes` the approximate text size per shingle-counting task.
    Neither affects the result.

    If `count_links` is set, `n_links` holds each document's number of direct neighbours. This needs
    a third pass over all distinct sets in each component, which is quadratic in component size.

    Null or blank text has an empty shingle set and matches nothing. Text is never truncated. Rows
    are deduplicated by id, keeping the greatest text, and rows with a null id are dropped because
    they cannot be identified. Empty input returns no rows. Other columns are ignored.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and a threshold lies in (0, 1]"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_id(select_id_and_text(docs).filter("doc_id IS NOT NULL"))
    with StagingArea(docs.sparkSession) as staging:
        set_sizes, sets = build_shingle_sets(texts, shingle_size, bucket_bytes, staging)
        is_candidate = (
            col("shared") * threshold_ratio.denominator
            >= col("size") * threshold_ratio.numerator
        )
        distinct_sets, doc_to_set = _deduplicate_sets(
            sets.filter(is_candidate), staging
        )
        prefixes = staging.keep(
            map_columns(
                distinct_sets, _prefixes, _PREFIX_SCHEMA, threshold=threshold_ratio
            )
        )
        num_partitions = estimate_num_partitions(
            docs, distinct_sets.count(), _SETS_PER_TASK
        )

        def run_pass(
            assignments: DataFrame,
            func: PartitionFunc = _find_edges,
            schema: str = _EDGE_SCHEMA,
        ) -> DataFrame:
            tile_sets = assignments.select(*TILE_KEY, "in_low", "in_high", "id").join(
                distinct_sets, "id"
            )
            tiles = by_tile(tile_sets, num_partitions)
            return staging.keep(
                map_columns(tiles, func, schema, threshold=threshold_ratio)
            )

        block_load = block_sets * _BASE_LOAD_PER_SET
        first_pass_edges = run_pass(
            _build_first_pass_blocks(prefixes, block_load / _FIRST_PASS_SHARE, staging)
        )
        second_pass_edges = run_pass(
            _build_second_pass_tiles(
                prefixes, label_components(first_pass_edges), block_load, staging
            )
        )
        components = label_components(
            first_pass_edges.union(second_pass_edges)
        ).withColumnRenamed("node", "id")
        output_exprs = [
            "size AS n_shingles",
            "coalesce(component, id, doc_id) AS component_id",
        ]
        if count_links:
            neighbour_counts = run_pass(
                _build_all_pairs_tiles(prefixes, components, block_load),
                _count,
                _NEIGHBOUR_COUNT_SCHEMA,
            )
            components = components.join(
                neighbour_counts.groupBy("id").agg(expr("sum(partners) partners")), "id"
            )
            output_exprs.append(
                "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"
            )
        clustered_docs = set_sizes.join(
            skew_safe_lookup(doc_to_set, components, ["id"]), "doc_id", "left"
        )
        return materialize(clustered_docs.selectExpr("doc_id", *output_exprs))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each cluster and all rows with a null id, unmodified."""
    docs = deduplicate_by_id(docs)
    duplicate_id_col = unique_column_name(docs, "copy_id")
    clusters = cluster_near_duplicates(docs, shingle_size, threshold)
    duplicates = clusters.filter("doc_id <> component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    return docs.join(duplicates, col("doc_id") == col(duplicate_id_col), "left_anti")


def _deduplicate_sets(
    sets: DataFrame, staging: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, each with its lowest `doc_id` as `id`, and a `doc_id`-`id` map."""
    dedup_key_expr = (
        "struct(if(shared = size, NULL, doc_id), tokens[0], xxhash64(tokens))"
    )
    sets = staging.keep(sets.withColumn("content", expr(dedup_key_expr).cast("string")))
    distinct_sets = staging.keep(
        sets.groupBy("content", "size").agg(
            F.min("doc_id").alias("id"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )
    set_ids = distinct_sets.select("content", "id", "copies")
    doc_to_set = skew_safe_lookup(
        sets.select("doc_id", "content"), set_ids, ["content"]
    )
    return distinct_sets.drop("content"), doc_to_set.drop("content")


def _build_first_pass_blocks(
    prefixes: DataFrame, block_load: float, staging: StagingArea
) -> DataFrame:
    """Assign sets to first-pass blocks. Each block also includes the pivot of its members."""
    pivot = F.max(struct("typical", "id")).alias("best")
    token_pivots = (
        prefixes.groupBy("token")
        .agg(pivot, count("*").alias("holders"))
        .filter("holders > 1")
    )
    assignments = staging.keep(
        skew_safe_lookup(prefixes, token_pivots, ["token"], "inner")
        .groupBy("id", "load")
        .agg(F.max("best")["id"].alias("cell"))
    )
    block_counts = assignments.groupBy("cell").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    return (
        skew_safe_lookup(assignments, block_counts, ["cell"], "inner")
        .withColumn("low_block", expr("explode(sequence(1, least(blocks, 2)))"))
        .withColumn("high_block", expr("pmod(xxhash64(id, low_block), blocks)"))
        .select(*TILE_KEY, explode(array("id", "cell")).alias("id"))
        .distinct()
        .withColumns({"in_low": lit(True), "in_high": lit(True)})
    )


def _build_second_pass_tiles(
    prefixes: DataFrame, components: DataFrame, block_load: int, staging: StagingArea
) -> DataFrame:
    """Assign sets to second-pass tiles.

    The first token that a similar pair shares is always `early` in the smaller set, so a pair can
    also be skipped if neither set has an `early` token among those assigned to the component.
    """
    labelled_prefixes = staging.keep(
        prefixes.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).selectExpr(
            "id", "token", "early", "load", "coalesce(component, id) AS component"
        )
    )
    token_components = (
        labelled_prefixes.groupBy("token", "component")
        .agg(count("*").alias("holders"), F.max("early").alias("early"))
        .groupBy("token")
        .agg(
            F.max(struct("holders", "component"))["component"].alias("cell"),
            ((count("*") > 1) & F.max("early")).alias("open"),
        )
        .filter("open")
    )
    external_flag, early_flag = 2, 1
    assignments = staging.keep(
        skew_safe_lookup(labelled_prefixes, token_components, ["token"], "inner")
        .groupBy("cell", "id", "load")
        .agg(
            expr(
                f"max(if(component = cell, 0, {external_flag}) + if(early, {early_flag}, 0)) AS part"
            )
        )
    )
    return replicate_to_tiles(
        assignments,
        expr(f"part | other_part = {external_flag + early_flag}"),
        block_load,
    )


def _build_all_pairs_tiles(
    prefixes: DataFrame, components: DataFrame, block_load: int
) -> DataFrame:
    """Assign sets to tiles so that every pair within a component is compared exactly once."""
    members = prefixes.select("id", "load").distinct().join(components, "id")
    assignments = members.selectExpr("id", "load", "component AS cell", "0 AS part")
    return replicate_to_tiles(assignments, lit(True), block_load)


def _token_fields(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [field.to_numpy() for field in batch["tokens"].flatten().flatten()]


def _prefixes(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    """Yield each set's prefix: the tokens whose suffix is large enough to reach the threshold.

    A token is `early` if this holds even against a set of equal or greater size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        frequency, _, signature, weight = _token_fields(batch)
        token_counts = list_lengths(batch["tokens"])
        sizes = batch["size"].to_numpy()
        set_indices = lengths_to_segment_ids(token_counts)
        cumulative_weight = lengths_to_offsets(weight)
        suffix_weight = (
            cumulative_weight[lengths_to_offsets(token_counts)[1:]][set_indices]
            - cumulative_weight[:-1]
        )
        mean_log_frequency = (
            np.bincount(set_indices, weight * np.log(frequency), len(batch)) / sizes
        )
        prefix_indices = np.flatnonzero(
            suffix_weight * denominator >= numerator * sizes[set_indices]
        )
        set_indices = set_indices[prefix_indices]
        yield {
            "id": batch["id"].take(set_indices),
            "token": signature[prefix_indices],
            "early": suffix_weight[prefix_indices] * (numerator + denominator)
            >= 2 * numerator * sizes[set_indices],
            "load": token_counts[set_indices] + _BASE_LOAD_PER_SET,
            "typical": mean_log_frequency[set_indices],
        }


def _find_edges(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    tile_edges = (
        spanning_edges(
            *tile["id"].to_numpy()[np.argwhere(_adjacency_matrix(tile, threshold)).T]
        )
        for tile in iter_tiles(batches)
        if len(tile) > 1
    )
    for edge_batch in batch_by_size(
        tile_edges, lambda edges: len(edges[0]) + 1, _EDGE_BATCH_SIZE
    ):
        yield dict(zip("ab", map(np.concatenate, zip(*edge_batch))))


def _count(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    for tile in iter_tiles(batches):
        adjacency = _adjacency_matrix(tile, threshold)
        np.fill_diagonal(adjacency, False)
        yield {
            "id": tile["id"],
            "partners": (adjacency | adjacency.T) @ tile["copies"].to_numpy(),
        }


def _adjacency_matrix(tile: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking similar pairs between the tile's low and high blocks."""
    *key_fields, weight = _token_fields(tile)
    order = np.lexsort(key_fields[::-1])
    run_starts, run_lengths = find_equal_runs(*(field[order] for field in key_fields))
    token_ids = np.empty(len(order), dtype=np.int64)
    token_ids[order] = lengths_to_segment_ids(run_lengths)

    sets = np.split(token_ids, lengths_to_offsets(list_lengths(tile["tokens"]))[1:-1])
    tree = PrefixTree(sets, tile["size"].to_numpy(), weight[order[run_starts]])
    build_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy(False)) for side in ("in_low", "in_high")
    )
    for set_index in build_indices:
        tree.store(set_index)
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    for set_index, neighbours in tree.similar(probe_indices, threshold):
        adjacency[set_index, neighbours] = True
    return adjacency
