"""Public-transit data jobs on Apache Spark: timetables, realtime feeds and live arrivals."""

from stopwise.session import build_session
from stopwise.sources.dataset import Dataset
from stopwise.store import Store

__all__ = ["Dataset", "Store", "build_session"]
