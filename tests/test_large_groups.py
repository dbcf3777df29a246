"""Tests for the operators that mitigate data skew by splitting a hot key across tasks."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from stopwise.operators import ordered
from stopwise.operators.keyed import skew_safe_lookup, salted_join
from stopwise.queries import arrivals
from tests.builders import entity, settings
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("small", [True, False, None])
def test_running_aggregates_match_python_reference(spark, as_on_a_cluster, small):
    random_choice = random.Random(4).choice
    input_rows = [
        (
            random_choice(["hot", "hot", "cold", None]),
            n,
            random_choice([None, None, n % 7, -n]),
        )
        for n in range(300)
    ]
    input_rows += [("only nulls", n, None) for n in range(90)] + [("single", 0, 5)]

    expected = []
    for group, position, value in input_rows:
        preceding = [
            v for g, n, v in input_rows if g == group and n < position and v is not None
        ]
        following = [
            v for g, n, v in input_rows if g == group and n > position and v is not None
        ]
        expected.append(
            {
                "group": group,
                "place": position,
                "value": value,
                "last": preceding[-1] if preceding else None,
                "next": following[0] if following else None,
                "total": sum(preceding) if preceding else None,
                "least": min(preceding, default=None),
                "greatest": max(preceding, default=None),
                "rows": sum(g == group and n < position for g, n, _ in input_rows)
                or None,
            }
        )

    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(input_rows, "group string, place int, value int"),
        ["group"],
        ["place"],
        small,
        last=ordered.previous_value("value"),
        next=ordered.next_value("value"),
        total=ordered.sum_before("value"),
        least=ordered.min_before("value"),
        greatest=ordered.max_before("value"),
        rows=ordered.count_before(),
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_split_large_group_across_partitions(spark, as_on_a_cluster):
    df = spark.range(8000).withColumn("group", lit("hot"))
    result_df = ordered.with_running_aggregates(
        df, ["group"], ["id"], place=ordered.count_before()
    )
    partition_sizes = Counter(
        row[0] for row in result_df.select(spark_partition_id(), "place").collect()
    )
    assert max(partition_sizes.values()) < 5000


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, as_on_a_cluster):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(50).groupBy(col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_lookup(skewed_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_returns_each_pair_exactly_once(spark, as_on_a_cluster):
    keys = ["hot"] * 40 + ["cold", "cold", None]
    left_df = spark.createDataFrame(
        list(enumerate([*keys, "left only"])), "a int, key string"
    )
    right_df = spark.createDataFrame(list(enumerate(keys)), "b int, key string")
    pairs = (
        salted_join(left_df, right_df, ["key"], block_rows=3).select("a", "b").collect()
    )
    indices = range(len(keys))
    expected = [
        (a, b) for a, b in product(indices, indices) if keys[a] and keys[a] == keys[b]
    ]
    assert sorted(map(tuple, pairs)) == expected
