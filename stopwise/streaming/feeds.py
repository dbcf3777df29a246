"""Streaming ingestion of landed schedule archives and realtime snapshots.

Both batch jobs commit their progress atomically with their tables and skip input that is already
processed. A replayed batch or a redelivered file is therefore a no-op.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stopwise.functions.fields import NullPolicy
from stopwise.plans.realtime import catch_up
from stopwise.plans.schedule import load_schedule
from stopwise.sources.landing import LandingZone
from stopwise.store import Store
from stopwise.streaming.batches import start_stream


def follow_archives(
    store: Store, archives: DataFrame | LandingZone, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates the timetable from archives arriving in `feed_seq` order."""
    return start_stream(store, archives, "schedule", load_schedule, every)


def follow_snapshots(
    store: Store,
    snapshots: DataFrame | LandingZone,
    every: str | None = None,
    policy: NullPolicy = NullPolicy.PARITY,
    zone: str = "UTC",
) -> StreamingQuery:
    """Start a query that updates entity state and live arrivals from a stream of complete polls.

    A batch may contain several polls, e.g. after an outage. The result is the same as applying
    them sequentially.
    """
    return start_stream(
        store, snapshots, "realtime", partial(catch_up, policy=policy, zone=zone), every
    )
