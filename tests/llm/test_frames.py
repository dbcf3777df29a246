"""Tests that the shared helpers bound task sizes and keep redundant work out of query plans."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr

from stopwise.llm.fertility import apply_quality_rules
from stopwise.llm.frames import map_columns
from stopwise.llm.tiles import TILE_KEY, replicate_to_tiles
from stopwise.llm.words import TokenizedTexts, to_bytes_list
from tests.comparison import records
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS


def test_tokenization_matches_reference_without_hash_collisions():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("a" * size + suffix for size in range(40) for suffix in "b\x00"),
    ] * 2
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    expected = [word.encode() for text in texts for word in plain.words(text)]
    assert to_bytes_list(tokenized.strings()) == expected
    assert tokenized.counts().tolist() == [len(plain.words(text)) for text in texts]
    hashes = tokenized.hashes()
    assert (
        len(set(zip(expected, hashes))) == len(set(expected)) == len(np.unique(hashes))
    )


def test_map_columns_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return ({"size": [batch.nbytes]} for batch in batches)

    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000) AS text")
    batch_sizes = [
        row["size"]
        for row in records(map_columns(texts_df, get_batch_sizes, "size long"))
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 3_000_000


def test_quality_filter_evaluates_udf_once_without_shuffle(spark):
    docs_df = spark.range(0, 1000, 1, 1000).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    plan = (
        apply_quality_rules(docs_df)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_skewed_cell_is_split_into_small_tiles_covering_all_required_pairs(spark):
    df = spark.range(300).selectExpr(
        "id", "1 AS load", "7L AS cell", "int(id < 20) AS part"
    )
    tiles_df = replicate_to_tiles(df, df.part + col("other_part") > 0, block_load=10)
    ids_per_tile = [
        row.ids
        for row in tiles_df.groupBy(*TILE_KEY)
        .agg(expr("collect_list(id) ids"))
        .collect()
    ]
    pairs = {(a, b) for ids in ids_per_tile for a in ids for b in ids if a < 20}
    assert (
        len(pairs) == 20 * 300
        and max(map(len, ids_per_tile)) < 40
        and len(ids_per_tile) <= 2 * 30
    )
