"""Tests that projecting position reports onto shapes shuffles each segment only once."""

from stopwise.analytics import trip_matching
from stopwise.operators.history import REPORT_KEY
from stopwise.scratch import materialize


def test_segments_are_shuffled_once(spark, as_on_a_cluster, traffic):
    segments_df = spark.sql(
        """SELECT 'A' agency_id, string(id) shape_id, 1 number, 1D from_lat, 1D from_lon,
                  1.00001D to_lat, 1D to_lon, 1D metres, 0D done, 1D length FROM range(400)"""
    )
    key_exprs = (f"'x' AS {name}" for name in REPORT_KEY)
    report_df = spark.range(1).selectExpr(
        *key_exprs, "1D AS latitude", "1D AS longitude"
    )
    projected_df = materialize(
        trip_matching._project_onto_shapes(
            report_df, segments_df, trip_matching.SEARCH_TOLERANCES[0]
        )
    )
    assert projected_df.count() == 400
    assert sum(traffic.shuffles) < segments_df.count() + projected_df.count() + 50
