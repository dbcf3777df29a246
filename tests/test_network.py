"""Tests for connected components, rides and journeys against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

import pytest
from stopwise.operators.components import connected_components
from tests.builders import entity, read_rows
from tests.comparison import records

parametrize_datasets = pytest.mark.parametrize("data", ["small_data", "odd_data"])


@pytest.fixture
def data_dir(request, data) -> str:
    if data == "odd_data":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(data)


def count_row_tuples(df) -> Counter:
    return Counter(tuple(row.values()) for row in records(df))


def build_stop_time_pairs(stop_times: list[dict]) -> list[tuple[dict, dict]]:
    """Pair each stop time with every later stop time of the same trip instance."""
    trip_instances = defaultdict(list)
    for stop_time in sorted(stop_times, key=lambda row: row["stop_sequence"]):
        trip_instances[stop_time["trip_id"], stop_time.get("service_date")].append(
            stop_time
        )
    return [
        pair
        for trip_stop_times in trip_instances.values()
        for pair in combinations(trip_stop_times, 2)
    ]


def load_platform_to_station(data_dir: str) -> dict[str, str]:
    stops = read_rows(data_dir, "stops")
    station_ids = {stop["stop_id"] for stop in stops if stop["location_type"] == 1}
    return {
        s["stop_id"]: s["parent_station"]
        for s in stops
        if s["parent_station"] in station_ids
    }


def test_long_chain_and_star_graph_each_form_one_component(spark, as_on_a_cluster):
    chain = [f"c{n}" for n in range(3000)]
    random.Random(5).shuffle(chain)
    spokes = [f"s{n}" for n in range(2000)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *(("hub", s) for s in spokes)], "a string, b string"
    )
    nodes_df = spark.createDataFrame(
        [(n,) for n in (*chain, *spokes, "hub", "alone")], "node string"
    )
    components_df = connected_components(nodes_df, edges_df, piece_edges=1000).drop(
        "node"
    )
    assert count_row_tuples(components_df) == {
        ("c0", 3000): 3000,
        ("hub", 2001): 2001,
        ("alone", 1): 1,
    }
