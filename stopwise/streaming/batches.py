"""Helpers for running a job on each micro-batch and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stopwise.files import Location
from stopwise.scratch import StagingArea, releasing_checkpoints
from stopwise.sources.landing import LandingZone
from stopwise.store import CommitConflictError, Store


def start_stream(
    store: Store,
    stream: DataFrame | LandingZone,
    name: str,
    job: Callable[[Store, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `job` on each micro-batch and keeps its checkpoint in the store.

    The query polls for input every `trigger_interval`, e.g. "30 seconds". If that is omitted, it
    processes the available data and stops. Spark reruns the last batch after a failure, so the job
    must commit once and be idempotent. The job is also retried on a commit conflict.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        while True:
            with suppress(CommitConflictError), releasing_checkpoints():
                job(
                    store,
                    stream.read(store) if isinstance(stream, LandingZone) else batch_df,
                )
                return

    source = stream.arrivals if isinstance(stream, LandingZone) else stream
    return (
        source.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def replay_in_batches(
    df: DataFrame,
    order_col: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
    schema: StructType | None = None,
) -> None:
    """Replay stored rows through a streaming job, to backfill a new store or test a change.

    Rows are split into roughly equal batches by the numeric `order_col`, with ties in the same
    batch. After each batch lands, `start_query` restarts the job from its checkpoint. The stream's
    `schema` may be wider than that of `df`; missing fields are read as null.
    """
    spark = df.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )[:-1]
    batch_index = sum(
        ((order_col > boundary).cast("int") for boundary in boundaries), lit(0)
    )

    with StagingArea(spark) as staging:
        batch_dirs = staging.split(df, batch_index).folders
        landing_dir = (staging.folder / "landing").make_folder()
        reader = spark.readStream.schema(schema or df.schema).option(
            "recursiveFileLookup", True
        )
        for batch_id in sorted(batch_dirs, key=int):
            Location(spark, batch_dirs[batch_id]).rename(landing_dir / batch_id)
            start_query(reader.parquet(str(landing_dir))).awaitTermination()
