"""Build the authority registry and the realtime fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopwise.functions.fields import null_if_zero, text
from stopwise.operators.keyed import top_n_per_key
from stopwise.sources.snapshots import OK

FETCH_STATUS_SUCCESS = 1


def find_new_authorities(snapshots: DataFrame, registered: DataFrame) -> DataFrame:
    """Return the unregistered authorities, each with the URL of its first fetch."""
    fetches = snapshots.select("authority", "url", "poll_at", "fetched_at", "fetch_id")
    first_fetches = top_n_per_key(
        fetches, ["authority"], ["poll_at", "fetched_at", "fetch_id"], count=1
    )
    return first_fetches.join(
        registered.select("authority"), "authority", "left_anti"
    ).selectExpr("authority", "url", "poll_at AS created_at")


def fetch_log(decoded: DataFrame) -> DataFrame:
    """Return one log row per successfully decoded snapshot. `feed_version` is the protocol version."""
    return decoded.filter(col("outcome") == OK).select(
        "fetch_id",
        "authority",
        "endpoint",
        "entity_type",
        "fetched_at",
        null_if_zero("header.timestamp", "feed_timestamp"),
        text("header.gtfs_realtime_version", "feed_version"),
        "entity_count",
        lit(FETCH_STATUS_SUCCESS).alias("status"),
    )


def failed_snapshots(decoded: DataFrame) -> DataFrame:
    """Return one quarantine row per snapshot that failed to decode."""
    return decoded.filter(col("outcome") != OK).selectExpr(
        "fetch_id", "authority", "endpoint", "fetched_at", "outcome AS reason"
    )


def build_fetch_log_from_entities(entities: DataFrame) -> DataFrame:
    """Build a partial fetch log from decoded entities alone, without the snapshots."""
    return (
        entities.groupBy("fetch_id")
        .agg(
            *(
                F.min(c).alias(c)
                for c in ("authority", "endpoint", "fetched_at", "feed_timestamp")
            ),
            (F.max("entity_pos").cast("long") + 1).alias("entity_count"),
        )
        .withColumns(
            {
                "feed_timestamp": null_if_zero("feed_timestamp"),
                "entity_type": lit(None).cast("string"),
                "feed_version": lit(None).cast("string"),
                "status": lit(FETCH_STATUS_SUCCESS),
            }
        )
    )
