"""Test extraction and auditing of schedule archives. The corrupt archives are synthetic."""

import json
import zipfile

import pytest
from pyspark.sql.functions import spark_partition_id

from stopwise.queries import schedule as queries
from stopwise.sources.archives import read_feed_files
from tests.builders import make_archive_row, make_dataframe, write_dataset, make_zip
from tests.comparison import records


def read_cells_by_file(spark, content) -> dict[str, list[list[str]]]:
    records_df = read_feed_files(
        make_dataframe(spark, "schedule_archives", [make_archive_row(1, content)] * 2)
    )
    files = {}
    for row in sorted(records(records_df), key=lambda row: row["row_pos"]):
        lines = files.setdefault(row["file_name"], [row["header"]])
        assert row["row_pos"] == len(lines) - 1
        lines.append(row["cells"])
    return files


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_parses_line_endings_quotes_and_ragged_records(spark, end):
    text = end.join(
        ["\ufeffa,b", '"x, ""y""", z ', "", f'"two{end}lines",', "short", "1,2,3"]
    )
    expected = [
        ["a", "b"],
        ['x, "y"', " z "],
        ["two\nlines", ""],
        ["short"],
        ["1", "2", "3"],
    ]
    files = {"f.txt": text, "g.txt": text + end}
    assert read_cells_by_file(spark, files) == {"f.txt": expected, "g.txt": expected}


def test_duplicate_base_names_use_last_member(spark):
    files = {
        "old/f.txt": "a\n1",
        "new/deep/f.txt": "a\n2",
        "F.TXT": "a\n3",
        "f.csv": "a\n4",
    }
    assert read_cells_by_file(spark, files) == {"f.txt": [["a"], ["2"]]}


def test_file_with_corrupt_tail_is_skipped_without_affecting_others(spark):
    large_csv = "a\n" + "1\n" * 50_000
    files = {
        "latin.txt": large_csv.encode() + b"\xe9",
        "flipped.txt": large_csv + "MARK",
        "good.txt": "a\n1",
    }
    content = make_zip(files, zipfile.ZIP_STORED).replace(b"MARK", b"DARK")
    assert read_cells_by_file(spark, content) == {"good.txt": [["a"], ["1"]]}


def test_large_files_and_cells_are_not_truncated(spark):
    lines = [["n"], ["x" * 1_000_000], *([str(n)] for n in range(45_000))]
    assert read_cells_by_file(
        spark, {"f.txt": "\n".join(line[0] for line in lines)}
    ) == {"f.txt": lines}


def test_large_file_is_split_across_tasks_at_record_boundaries(spark, as_on_a_cluster):
    text = "n,note\n" + "".join(
        f'{n},"a\n\nb\nc"\n{n},5" tall\n' for n in range(40_000)
    )
    records_df = read_feed_files(
        make_dataframe(
            spark, "schedule_archives", [make_archive_row(1, {"f.txt": text})]
        )
    )
    actual = records(records_df.withColumn("task", spark_partition_id()))
    assert {row["row_pos"]: row["cells"] for row in actual} == {
        row_pos: [str(row_pos // 2), '5" tall' if row_pos % 2 else "a\n\nb\nc"]
        for row_pos in range(80_000)
    }
    assert len(actual) == 80_000 and len({row["task"] for row in actual}) > 1


def test_only_first_agency_record_is_primary(spark, tmp_path):
    contents = [
        {"agency.txt": "agency_id\nA\nB"},
        {"agency.txt": "agency_id,agency_id\nA,B"},
        {"agency.txt": "agency_id,agency_name\n,x\nA,y"},
        {"agency.txt": "Agency_id\nA"},
        {},
        b"no zip",
    ]
    data_dir = write_dataset(
        tmp_path,
        schedule_archives=[make_archive_row(n, c) for n, c in enumerate(contents)],
    )
    assert sorted(map(tuple, queries.primary_agency(spark, data_dir).collect())) == [
        (0, "A", "A", True),
        (1, "A", "B", False),
        (2, "A", None, False),
        (3, "A", None, False),
        (4, "A", None, False),
    ]
