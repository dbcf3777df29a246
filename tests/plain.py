"""Simple, unoptimized reference implementations of the Spark jobs that parse raw bytes."""

from __future__ import annotations

import csv
import io
import zipfile
from datetime import timedelta

import pyarrow as pa

from stopwise.schemas import TIMETABLE_TABLES
from tests.builders import make_arrow_table
from tests.comparison import run_reference_sql


def distinct(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def read_text_members(content: bytes | None) -> dict[str, tuple[str, bytes]] | None:
    """Map each .txt member's base name to its path and bytes, or return None for an invalid zip."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    paths = [path for path in archive.namelist() if path.endswith(".txt")]
    return {path.split("/")[-1]: (path, archive.read(path)) for path in paths}


def unpack_archives(archives: list[dict]) -> list[dict]:
    """Parse zipped feed deliveries into `feed_records` rows."""
    records = []
    for row in distinct(archives, "feed_seq"):
        for file_name, (_, data) in (read_text_members(row["content"]) or {}).items():
            try:
                text = data.decode("utf-8-sig")
            except UnicodeDecodeError:
                continue
            lines = [
                line for line in csv.reader(io.StringIO(text, newline=None)) if line
            ]
            for row_pos, cells in enumerate(lines[1:]):
                source_location = {"file_name": file_name, "row_pos": row_pos}
                records.append(
                    {**row, **source_location, "header": lines[0], "cells": cells}
                )
    return records


def merge_timetables(data_dir: str, archives: list[dict]) -> dict[str, pa.Table]:
    """Merge zipped deliveries into the timetable tables, keeping each row's source `feed_seq`."""
    records = make_arrow_table("feed_records", unpack_archives(archives))
    return {
        name: run_reference_sql(f"load_{name}", data_dir, feed_records=records)
        for name in TIMETABLE_TABLES
    }


def align_fetch_times_with_polls(entities: list[dict]) -> pa.Table:
    """Shift `fetched_at` so that entities from later polls have later fetch times."""
    poll_ranks = {
        poll_at: n
        for n, poll_at in enumerate(sorted({row["poll_at"] for row in entities}))
    }
    shifted_rows = (
        {
            **row,
            "fetched_at": row["fetched_at"]
            + timedelta(days=poll_ranks[row["poll_at"]]),
        }
        for row in entities
    )
    return make_arrow_table("rt_entities", shifted_rows)
