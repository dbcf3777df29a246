"""Unpack zipped GTFS schedules on the executors, one archive per input row.

Zip files are not splittable, so each archive is decompressed by a single task. That task only
splits the text into blocks on record boundaries. The blocks are then repartitioned and parsed in
parallel, so one very large archive does not become a bottleneck for the load.
"""

from __future__ import annotations

import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.operators.keyed import deduplicate_by_id
from stopwise.schemas import TIMETABLE_TABLES
from stopwise.sinks.whole_files import SharedFolder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMETABLE_FILES = tuple(f"{table}.txt" for table in TIMETABLE_TABLES)

_BLOCK_CHARACTERS = 1 << 17
_BLOCKS_PER_BATCH = 64
_MAX_BUFFERED_BYTES = 128 << 20
_BLOCK_SCHEMA = "file_name string, header array<string>, row_pos bigint, records bigint, text string"
_FILE_LISTING_SCHEMA = (
    "files array<struct<file_name: string, member: string, size_bytes: bigint>>"
)
_FILE_SCHEMA = "feed_seq bigint, agency_id string, file_name string"

# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported content.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(
    archives_df: DataFrame, file_names: Collection[str] | None = None
) -> DataFrame:
    """Unpack each distinct archive once, replacing `content` with a listing row and block rows.

    The listing row holds the archive's text `files`, or null if the content is not a valid zip.
    Block rows hold the `text` of the readable files, optionally limited to `file_names`. Each has
    a `file_name`, a `header` and a count of complete `records` starting at `row_pos`. A file that
    cannot be decompressed or is not UTF-8 yields no blocks and does not affect other files.
    """
    unpacked_schema = StructType.fromDDL(f"{_BLOCK_SCHEMA}, {_FILE_LISTING_SCHEMA}")
    unpacked_type = pa.struct(to_arrow_schema(unpacked_schema))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, row)
                for index, content in enumerate(batch["content"])
                for row in _read_archive_blocks(content.as_py(), file_names)
            )
            while chunk := list(islice(rows, _BLOCKS_PER_BATCH)):
                indices, values = zip(*chunk)
                metadata = batch.drop_columns("content").take(list(indices))
                columns = [
                    *metadata.columns,
                    *pa.array(values, unpacked_type).flatten(),
                ]
                yield pa.record_batch(
                    columns, [*metadata.column_names, *unpacked_schema.names]
                )

    schema = StructType([*archives_df.drop("content").schema, *unpacked_schema])
    return deduplicate_by_id(archives_df, "feed_seq").mapInArrow(unpack_batches, schema)


def select_file_listings(unpacked_df: DataFrame) -> DataFrame:
    """Return the `files` listing row of each unpacked archive."""
    block_columns = ("file_name", "header", "row_pos", "records", "text")
    return unpacked_df.where("file_name IS NULL").drop(*block_columns)


def parse_csv_records(unpacked_df: DataFrame) -> DataFrame:
    """Parse the unpacked files into one row per CSV record.

    Each row has the archive's `feed_seq` and configured `agency_id`, the file's `header`, and the
    record's position `row_pos` and parsed `cells`.
    """
    blocks_df = unpacked_df.where("file_name IS NOT NULL").select(
        "feed_seq", "agency_id", "file_name", "header", "row_pos", "records", "text"
    )
    return blocks_df.repartition("feed_seq", "file_name", "row_pos").mapInArrow(
        _parse_block_batches,
        f"{_FILE_SCHEMA}, row_pos bigint, header array<string>, cells array<string>",
    )


def count_records(unpacked_df: DataFrame) -> DataFrame:
    """Return the `row_count` of each file that has records, without parsing them."""
    blocks_df = unpacked_df.where("file_name IS NOT NULL")
    return blocks_df.groupBy("feed_seq", "file_name").agg(
        F.sum("records").alias("row_count")
    )


def list_feed_files(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive and text file; `known` flags files that map to timetable tables."""
    listings_df = select_file_listings(
        unpack_archives(archives_df.select("feed_seq", "content"), file_names=())
    )
    return listings_df.select("feed_seq", inline("files")).withColumn(
        "known", col("file_name").isin(*TIMETABLE_FILES)
    )


def read_feed_files(
    archives_df: DataFrame, file_names: Collection[str] | None = None
) -> DataFrame:
    """Return one row per CSV record of each distinct archive, from all text files or `file_names`."""
    return parse_csv_records(
        unpack_archives(
            archives_df.select("feed_seq", "agency_id", "content"), file_names
        )
    )


def stream_feed_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Like `read_feed_files`, but stream zips of any size from `folder`.

    Each input row identifies a `file_name` in the zip `archive_name`; its `feed_seq` and `agency_id`
    are passed through. Zips are never fully loaded into memory. Missing or corrupt files raise.
    """
    schema = StructType.fromDDL(f"feed_seq bigint, agency_id string, {_BLOCK_SCHEMA}")
    block_type = pa.struct(to_arrow_schema(schema))

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_rows = (file_row for batch in batches for file_row in batch.to_pylist())
        blocks = (
            block
            for file_row in file_rows
            for block in _read_stored_file_blocks(folder, file_row)
        )
        while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, block_type))

    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files_df.repartition(num_partitions, "archive_name", "file_name")
    return parse_csv_records(repartitioned_df.mapInArrow(decompress_files, schema))


def _read_stored_file_blocks(folder: str, file_row: dict) -> Iterator[tuple]:
    with SharedFolder(folder).open(file_row["archive_name"]) as stream, zipfile.ZipFile(
        stream
    ) as archive:
        for block in _split_into_blocks(
            _text(archive, archive.getinfo(file_row["file_name"]))
        ):
            yield file_row["feed_seq"], file_row["agency_id"], file_row[
                "file_name"
            ], *block


def _open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except _ARCHIVE_READ_ERRORS:
        return None


def _get_text_members(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """Return the `.txt` members keyed by base name, keeping the last of any duplicates."""
    members = (
        member for member in archive.infolist() if member.filename.endswith(".txt")
    )
    return {member.filename.rpartition("/")[2]: member for member in members}


def _text(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), encoding="utf-8-sig")


def _parse_csv_lines(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse CSV records with the field size limit lifted, skipping empty lines."""
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(lines))


def _read_archive_blocks(
    content: bytes | None, file_names: Collection[str] | None
) -> Iterator[tuple]:
    archive = _open_zip(content)
    members = _get_text_members(archive) if archive else {}
    listing = [
        (name, member.filename, member.file_size) for name, member in members.items()
    ]
    yield None, None, None, None, None, listing if archive else None
    for name, member in members.items():
        if file_names is None or name in file_names:
            yield from (
                (name, *block, None)
                for block in _read_validated_blocks(archive, member)
            )


def _read_validated_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterable[tuple]:
    """Return a file's blocks, or no blocks if any part of it is corrupt.

    Blocks are buffered until EOF. Only files too large to buffer are read twice, first to validate.
    """
    try:
        if member.file_size <= _MAX_BUFFERED_BYTES:
            return list(_split_into_blocks(_text(archive, member)))
        with _text(archive, member) as stream:
            while stream.read(_BLOCK_CHARACTERS):
                pass
    except _ARCHIVE_READ_ERRORS:
        return []
    return _split_into_blocks(_text(archive, member))


def _split_into_blocks(
    stream: io.TextIOWrapper,
) -> Iterator[tuple[list[str], int, int, str]]:
    """Yield (header, first record position, record count, text) for each block.

    A block without quotes has one record per non-empty line, so it can be split without parsing.
    """
    with stream:
        header, start_pos = next(_parse_csv_lines(stream), []), 0
        while block := stream.read(_BLOCK_CHARACTERS) + stream.readline():
            if '"' in block:
                block, record_count = _complete_block(block, stream)
            else:
                lines = block.split("\n")
                record_count = len(lines) - lines.count("")
            if record_count:
                yield header, start_pos, record_count, block
                start_pos += record_count


def _complete_block(block: str, stream: io.TextIOWrapper) -> tuple[str, int]:
    """Extend a block that may end inside quotes to a record boundary; return it and its record count."""
    block_buffer, extra_lines = io.StringIO(block), []

    def iter_lines() -> Iterator[str]:
        yield from iter(block_buffer.readline, "")
        for line in iter(stream.readline, ""):
            extra_lines.append(line)
            yield line

    record_count = 0
    for _ in _parse_csv_lines(iter_lines()):
        record_count += 1
        if block_buffer.tell() == len(block):
            break
    return block + "".join(extra_lines), record_count


def _parse_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _BLOCKS_PER_BATCH):
            blocks = batch.slice(offset, _BLOCKS_PER_BATCH)
            starts = blocks["row_pos"].to_numpy()
            counts = blocks["records"].to_numpy()
            record_metadata = blocks.drop_columns("text").take(
                np.repeat(np.arange(len(blocks)), counts)
            )
            texts = blocks["text"].to_pylist()
            cells = [
                record
                for text in texts
                for record in _parse_csv_lines(io.StringIO(text))
            ]
            yield pa.record_batch(
                {
                    **{
                        name: record_metadata[name]
                        for name in ("feed_seq", "agency_id", "file_name")
                    },
                    "row_pos": np.concatenate(
                        [*map(np.arange, starts, starts + counts)]
                    ),
                    "header": record_metadata["header"],
                    "cells": pa.array(cells, pa.list_(pa.string())),
                }
            )
