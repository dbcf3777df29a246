"""Near-duplicate detection for embeddings, using product quantisation and exact cosine reranking.

Each distinct vector is indexed as a member of its nearest inverted list, with a PQ code for its
residual, and probes its few nearest lists as a query. A list's queries and members are shuffled as
int8-quantised vectors into tiles of bounded size. Lookup tables prune nearly all pairs, with a
margin for both PQ and int8 error so that no true match is pruned. Only vectors that still have a
candidate are then joined to their full embeddings and compared exactly, and each tile emits only
neighbour counts and spanning edges. Exact duplicates are searched once, so they are never compared
pairwise; nor are vectors so close to the same hub that they are guaranteed to match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from stopwise.llm.arrays import (
    slice_by_size,
    list_lengths,
    to_list_array,
    spanning_edges,
)
from stopwise.llm.frames import (
    Batches,
    Columns,
    PartitionFunc,
    bounded_sample,
    map_columns,
    deduplicate_by_id,
    estimate_num_partitions,
)
from stopwise.llm.quantiser import Quantiser, quantise_int8, normalize_rows
from stopwise.llm.tiles import TILE_KEY, by_tile, iter_tiles, replicate_to_tiles
from stopwise.llm.words import to_byte_buffer
from stopwise.operators.components import label_components
from stopwise.operators.keyed import disable_broadcast, skew_safe_lookup
from stopwise.scratch import StagingArea, materialize

_ENCODED_SCHEMA = (
    "id long, copies long, length int, hub int, lists array<long>, "
    "codes binary, error float, rounded binary, step float"
)
_TILE_ROW_SCHEMA = "cell long, low_block long, high_block long, part int, id long"
_RESULT_SCHEMA = "id long, partners long, link long"
# 128-bit content hash, used as the join key instead of the full vector.
_CONTENT_HASH_EXPR = (
    "array(xxhash64(embedding), xxhash64(size(embedding), embedding)) AS content"
)
_VECTOR_BATCH_SIZE = 512
_QUERIES_PER_TASK = 250_000


def cluster_duplicate_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    list_rows: int = 256,
    sample_rows: int = 16_384,
    block_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    Two vectors are linked if the search finds the pair and the double-precision cosine similarity
    of their `embedding` is at least `threshold`. `n_links` counts a vector's direct neighbours,
    `component_id` is the minimum id in its connected component, and `kept` is true if that is its
    own id. The codebooks are trained on at most `sample_rows` vectors, targeting inverted lists of
    about `list_rows`, but every vector is indexed and queried. Each query probes enough lists to
    find a neighbour exactly at the threshold with probability `recall`; closer neighbours have
    higher recall, and a pair can be found from either side. A tile has about `block_rows` rows on
    each side, which does not affect the results.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    and neither are vectors of different dimensions. Exact duplicates are linked. Rows that share an
    id are deduplicated to the greatest embedding; rows with a null id cannot be identified and are
    dropped. Empty input gives empty output. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall lie in (0, 1]")
    input_df = vectors_df.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    embedding_type = (
        "array<float>" if input_df.dtypes[1][1] == "array<float>" else "array<double>"
    )
    typed_df = input_df.withColumn("embedding", col("embedding").cast(embedding_type))
    input_df = deduplicate_by_id(typed_df, "vec_id", "embedding")
    valid_df = input_df.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
        "AND exists(embedding, x -> x <> 0)"
    )
    with StagingArea(vectors_df.sparkSession) as staging:
        by_embedding = valid_df.groupBy("embedding")
        distinct = staging.keep(
            by_embedding.agg(expr("min(vec_id) id"), expr("count(*) copies"))
        )
        hashed_df = distinct.selectExpr(_CONTENT_HASH_EXPR, "id", "copies")
        clusters_df = hashed_df.selectExpr(
            "content", "copies AS n_links", "id AS component_id"
        )
        if count := distinct.count():
            sample = _sample_unit_vectors(distinct, sample_rows)
            quantiser = Quantiser.fit(sample, -(-count // list_rows), threshold, recall)
            clusters_df = _summarize_clusters(
                hashed_df,
                _search_neighbours(distinct, count, quantiser, block_rows, staging),
            )

        component_id = coalesce("component_id", "vec_id")
        labelled_df = skew_safe_lookup(
            valid_df.selectExpr("vec_id", _CONTENT_HASH_EXPR),
            clusters_df,
            ["content"],
            "inner",
        )
        return materialize(
            input_df.join(labelled_df, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
            )
        )


def _sample_unit_vectors(distinct: DataFrame, limit: int) -> np.ndarray:
    """Sample unit vectors in hash order, at the quantiser width for the most common dimension."""
    sample = bounded_sample(distinct, "id", limit).select("embedding").toArrow()
    vectors = sample["embedding"].combine_chunks()
    return _to_unit_vectors(
        vectors, Quantiser.width_for(np.bincount(list_lengths(vectors)).argmax())
    )


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy(), list_lengths(vectors), width)


def _search_neighbours(
    distinct: DataFrame,
    count: int,
    quantiser: Quantiser,
    block_rows: int,
    staging: StagingArea,
) -> DataFrame:
    """Return partial neighbour counts (`partners`), to be summed per `id`, and edges (`link`)."""
    encoded_df = staging.keep(
        map_columns(distinct, _encode, _ENCODED_SCHEMA, quantiser=quantiser)
    )
    num_partitions = estimate_num_partitions(
        distinct, count * quantiser.probes, _QUERIES_PER_TASK
    )

    def map_tiles(
        assignments_df: DataFrame,
        payload_df: DataFrame,
        task: PartitionFunc,
        schema: str,
    ) -> DataFrame:
        tiles_df = by_tile(
            assignments_df.join(disable_broadcast(payload_df), "id"), num_partitions
        )
        return staging.keep(map_columns(tiles_df, task, schema, quantiser=quantiser))

    codes_df = encoded_df.select("id", "codes", "error", "rounded", "step")
    candidates_df = map_tiles(
        _build_tiles(encoded_df, block_rows),
        codes_df,
        _shortlist_candidates,
        _TILE_ROW_SCHEMA,
    )
    full_vectors_df = disable_broadcast(distinct).join(
        encoded_df.select("id", "lists"), "id"
    )
    return map_tiles(
        candidates_df, full_vectors_df, _rerank, _RESULT_SCHEMA
    ).unionByName(_match_within_hubs(encoded_df))


def _build_tiles(encoded_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign vectors to tiles.

    `cell` encodes the vector dimension and the inverted list. `part` encodes the hub and the role:
    even for members, odd for queries.
    """
    assignments_df = encoded_df.selectExpr(
        "*", "posexplode(array_prepend(lists, lists[0])) AS (turn, list)"
    )
    assignments_df = assignments_df.selectExpr(
        "id",
        "shiftleft(bigint(length), 32) + list AS cell",
        "2 * hub + if(turn = 0, 0, 1) AS part",
        "1 AS load",
    )
    pair_condition = (
        "(part + other_part) % 2 = 1 AND (part < 2 OR part DIV 2 <> other_part DIV 2)"
    )
    return replicate_to_tiles(assignments_df, expr(pair_condition), block_rows).select(
        *TILE_KEY, "part", "id"
    )


def _match_within_hubs(encoded_df: DataFrame) -> DataFrame:
    """Count each vector's neighbours within its hub and link it to the hub's minimum id."""
    members_df = encoded_df.filter("hub > 0").select("id", "copies", "hub", "length")
    hubs_df = members_df.groupBy("hub", "length").agg(
        F.sum("copies").alias("total"), F.min("id").alias("link")
    )
    return skew_safe_lookup(members_df, hubs_df, ["hub", "length"], "inner").selectExpr(
        "id", "total - copies AS partners", "link"
    )


def _summarize_clusters(hashed_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    neighbour_counts_df = matches_df.groupBy("id").agg(
        F.sum("partners").alias("partners")
    )
    components_df = label_components(matches_df.selectExpr("id AS a", "link AS b"))
    return (
        hashed_df.join(neighbour_counts_df, "id", "left")
        .join(components_df.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(partners, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )


def _encode(batches: Batches, quantiser: Quantiser) -> Iterator[Columns]:
    for batch in batches:
        for offset, length in slice_by_size(
            np.ones(len(batch), dtype=np.int64), _VECTOR_BATCH_SIZE
        ):
            chunk = batch.slice(offset, length)
            vectors = _to_unit_vectors(chunk["embedding"], quantiser.width)
            probe_lists = quantiser.nearest_lists(vectors)
            codes, errors = quantiser.encode(vectors, probe_lists[:, 0])
            int8_vectors, scales = quantise_int8(vectors)
            yield {
                "id": chunk["id"],
                "copies": chunk["copies"],
                "length": list_lengths(chunk["embedding"]),
                "hub": quantiser.hub_of(vectors),
                "lists": to_list_array(
                    probe_lists.ravel(), np.arange(length + 1) * quantiser.probes
                ),
                "codes": [row.tobytes() for row in codes],
                "error": errors.astype(np.float32),
                "rounded": [row.tobytes() for row in int8_vectors],
                "step": scales,
            }


def _split_members_and_queries(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile with its member and query row indices, skipping tiles that lack either."""
    for tile in iter_tiles(batches):
        is_query = tile["part"].to_numpy() % 2 == 1
        if is_query.any() and not is_query.all():
            yield tile, np.flatnonzero(~is_query), np.flatnonzero(is_query)


def _shortlist_candidates(batches: Batches, quantiser: Quantiser) -> Iterator[Columns]:
    """Yield the rows that may have a match in their tile. Candidate pairs are never shuffled."""
    for tile, members, queries in _split_members_and_queries(batches):
        list_id = tile["cell"][0].as_py() % (1 << 32)
        ids, errors, scales = (
            tile[name].to_numpy() for name in ("id", "error", "step")
        )
        codes = to_byte_buffer(tile["codes"])[0].reshape(len(tile), -1)
        int8_vectors = (
            to_byte_buffer(tile["rounded"])[0].view(np.int8).reshape(len(tile), -1)
        )
        vectors = int8_vectors * scales[:, None]
        margin = scales.max() * np.sqrt(quantiser.width) / 2
        is_candidate = quantiser.candidates(
            vectors[queries], list_id, codes[members], errors[members] + margin
        )
        is_candidate &= ids[members, None] != ids[queries]

        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        members = members[member_mask]
        queries = queries[query_mask]
        is_candidate = is_candidate[member_mask][:, query_mask]
        is_candidate &= quantiser.within_reach(
            vectors[members], vectors[queries], 2 * margin
        )
        if is_candidate.any():
            candidate_rows = np.append(
                members[is_candidate.any(axis=1)], queries[is_candidate.any(axis=0)]
            )
            yield {
                name: tile[name].take(candidate_rows)
                for name in (*TILE_KEY, "part", "id")
            }


def _rerank(batches: Batches, quantiser: Quantiser) -> Iterator[Columns]:
    for tile, members, queries in _split_members_and_queries(batches):
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _to_unit_vectors(tile["embedding"], len(tile["embedding"][0]))
        is_match = vectors[members] @ vectors[queries].T >= quantiser.threshold

        # Count a pair found from both sides only once, where the lower id is the query.
        probe_lists = tile["lists"].flatten().to_numpy().reshape(len(tile), -1)
        member_id_is_lower = ids[members, None] <= ids[queries]
        for list_ids in probe_lists[members].T:
            is_match &= ~(
                member_id_is_lower & (list_ids[:, None] == probe_lists[queries, 0])
            )
        member_idx, query_idx = np.nonzero(is_match)
        if len(member_idx):
            src, dst = members[member_idx], queries[query_idx]
            neighbour_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
                dst, copies[src], len(tile)
            )
            yield {
                "id": ids[neighbour_counts > 0],
                "partners": neighbour_counts[neighbour_counts > 0].astype(np.int64),
            }
            yield dict(zip(("id", "link"), spanning_edges(ids[src], ids[dst])))
