"""A small synthetic dataset that covers feed edge cases.

Values are sampled from short lists to force key collisions and timestamp ties. The lists include
nulls, empty strings, zeros, extreme values, invalid dates, DST transitions and IDs that differ only
in case or whitespace. All malformed content is intentional.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime
from itertools import count
from tests.builders import entity

AUTHORITIES = ["north", "North", "süd/ost"]
AGENCY_TIMEZONES = {
    "A": "Europe/Lisbon",
    "a": "Etc/UTC",
    "B": "America/Noronha",
    "C": "Mars/Olympus",
}
AGENCIES = [*AGENCY_TIMEZONES, "unlisted"]
ROUTES = ["1", "2", "r3"]
SERVICES = ["daily", "weekdays", "reversed", "extra", "unlisted"]
SHAPES = ["long", "short", "dot", "unlisted"]
STATIONS = [f"station{n}" for n in range(5)]
STOPS = [*(f"s{n}" for n in range(24)), "S1", "s1 ", "ß", "😀", "￮"]
TRIPS = [*(f"t{n}" for n in range(36)), "T1", "t1 "]
MORNING = datetime(2025, 3, 31, 7, 30)
POLL_TIMES = [
    datetime(2025, 3, 31, 8, 0),
    datetime(2025, 3, 31, 8, 10),
    datetime(2025, 3, 31, 8, 25),
]
