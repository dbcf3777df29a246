"""Test that results are unchanged when the bucket count exceeds the shuffle partition limit."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from stopwise.llm.frames import (
    MAX_PARTITIONS_CONF,
    estimate_num_buckets,
    map_buckets,
    estimate_num_partitions,
)
from stopwise.llm.near_copies import cluster_near_duplicates
from stopwise.llm.passages import remove_repeated_passages
from tests.builders import settings
from tests.llm import plain
from tests.llm.corpus import index_by_id, make_documents_df


@pytest.fixture
def three_partitions(spark) -> Iterator[None]:
    with settings(spark, {MAX_PARTITIONS_CONF: "3"}):
        yield


def test_bucket_count_scales_with_corpus_and_partition_count_is_capped(spark):
    df = spark.range(0)
    total_bytes = 100 << 40
    bucket_bytes = 16 << 20
    assert (
        estimate_num_buckets(df, total_bytes, bucket_bytes)
        == total_bytes // bucket_bytes
    )
    assert estimate_num_partitions(df, total_bytes, bucket_bytes) == 200_000


def test_map_buckets_passes_one_complete_bucket_per_call(spark, three_partitions):
    def summarize_bucket(batches):
        bucket_ids = pa.Table.from_batches(batches)["bucket"]
        yield {"bucket": bucket_ids.unique(), "rows": [len(bucket_ids)]}

    df = spark.range(2000).selectExpr("id AS doc_id", "int(id % 20) AS bucket")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        actual = map_buckets(df, 20, summarize_bucket, "bucket int, rows long")
        actual = index_by_id(actual.withColumn("task", spark_partition_id()), "bucket")
    assert actual == {bucket: {"rows": 100, "task": bucket % 3} for bucket in range(20)}


def test_passage_deduplication_matches_reference(spark, texts, three_partitions):
    cleaned = index_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), bucket_bytes=50_000)
    )
    assert {
        n: plain.words(row["text"]) for n, row in cleaned.items()
    } == plain.remove_duplicate_spans(texts)


def test_near_duplicate_clusters_match_reference(spark, texts, three_partitions):
    actual = index_by_id(
        cluster_near_duplicates(make_documents_df(spark, texts), bucket_bytes=20_000)
    )
    expected = {
        n: cluster_info[:2] for n, cluster_info in plain.jaccard_groups(texts).items()
    }
    assert {n: tuple(row.values()) for n, row in actual.items()} == expected
