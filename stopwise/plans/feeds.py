"""End-to-end pipeline from raw feed bytes to the arrival board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.fields import NullPolicy
from stopwise.plans.arrivals import write_board
from stopwise.plans.realtime import ingest_snapshots
from stopwise.plans.schedule import load_schedule
from stopwise.store import Store


def run_feeds(
    store: Store,
    archives: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    policy: NullPolicy = NullPolicy.PRESENCE,
    board_length: int = 3,
) -> None:
    """Run the schedule job, the realtime job or both, depending on which input is given.

    The realtime job ends by writing the arrival board as of the latest poll.
    """
    if archives is not None:
        load_schedule(store, archives)
    if snapshots is not None:
        ingest_snapshots(store, snapshots, policy)
        latest_poll = snapshots.agg(F.max("poll_at")).first()[0]
        write_board(store, latest_poll, board_length)
