"""Write timetables as zipped GTFS feeds.

Rows are formatted as CSV lines, range-partitioned and sorted, then compressed in blocks across all
tasks regardless of skew in feed sizes. Because a zip is a single file, one task per feed then copies
the compressed blocks into it, holding one batch in memory at a time, and adds the central directory.
"""

from __future__ import annotations

import hashlib
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    replace,
    when,
)

from stopwise.files import Location
from stopwise.operators.keyed import union_all
from stopwise.schemas import DATE, STRING, TIMETABLE_TABLES, Table, TableProvider
from stopwise.scratch import materialize
from stopwise.sinks.whole_files import SharedFolder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SORT_COLUMNS = ("feed", "file", "named", "numbered")
_BLOCK_SCHEMA = (
    "feed string, file string, part long, place long, "
    "size long, crc long, shift long, deflated binary"
)
_CRC_POLYNOMIAL = 0xEDB88320
_DATA_DESCRIPTOR_FLAG = 0x08
_FINAL_DEFLATE_BLOCK = zlib.compress(b"", wbits=-zlib.MAX_WBITS)


def write_archives(tables: TableProvider, folder: Location) -> DataFrame:
    """Write one zip per value of the tables' `feed` column to a new or empty folder.

    The agency table determines which feeds are written. Each zip contains all eight files, with a
    header even if there are no records. Returns each `feed` with its `archive_name`.
    """
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    headers = map_from_arrays(
        lit([f"{name}.txt" for name in TIMETABLE_TABLES]),
        lit([",".join(table.columns) for table in TIMETABLE_TABLES.values()]),
    )
    headers_df = tables["agency"].select("feed", explode(headers).alias("file", "line"))
    record_dfs = (
        _to_csv_lines(tables[name], table) for name, table in TIMETABLE_TABLES.items()
    )
    # Break ties on `line` so that a retried task produces identical blocks.
    blocks_df = (
        union_all([headers_df, *record_dfs])
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS, "line")
        .select("feed", "file", "line")
        .mapInArrow(_deflate, _BLOCK_SCHEMA)
        .repartition("feed")
        .sortWithinPartitions("feed", "file", "part", "place")
    )
    write_partition = partial(_write_zips, folder=str(folder.make_folder()))
    return materialize(
        blocks_df.mapInArrow(write_partition, "feed string, archive_name string")
    )


def _to_csv_lines(df: DataFrame, table: Table) -> DataFrame:
    """Format each row as a CSV record, with sort keys in a schema common to all tables."""
    string_keys = (
        col(name).cast("string") for name in table.key if not name.endswith("_sequence")
    )
    sequence_key = next(
        (name for name in table.key if name.endswith("_sequence")), None
    )
    return df.select(
        "feed",
        lit(f"{table.name}.txt").alias("file"),
        concat_ws(
            ",", *map(_format_csv_cell, table.columns, table.columns.values())
        ).alias("line"),
        array(*string_keys).alias("named"),
        (col(sequence_key) if sequence_key else lit(0)).alias("numbered"),
    )


def _format_csv_cell(name: str, kind: str) -> Column:
    text = col(name).cast("string")
    if kind == DATE:
        text = replace(text, lit("-"))
    elif kind == STRING:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when(text.rlike('[",\r\n]'), quoted).otherwise(text)
    return coalesce(text, lit(""))


def _archive_name(feed: str) -> str:
    """Return a filesystem-safe archive name that is unique to the feed ID."""
    slug = re.sub("[^A-Za-z0-9]+", "-", feed[:60])
    return f"gtfs-{slug}-{hashlib.sha256(feed.encode()).hexdigest()[:16]}.zip"


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, bytes]]:
    """Split each batch at feed and file boundaries, yielding (feed, file, encoded lines)."""
    for batch in filter(len, batches):
        feed, file = batch["feed"], batch["file"]
        is_boundary = pc.or_(
            pc.not_equal(feed[1:], feed[:-1]), pc.not_equal(file[1:], file[:-1])
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            lines = batch["line"][start:end].to_numpy(zero_copy_only=False)
            yield feed[start].as_py(), file[start].as_py(), (
                "\n".join(lines) + "\n"
            ).encode()


def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress lines into byte-aligned, non-final DEFLATE blocks that concatenate in any order."""
    partition_id = TaskContext.get().partitionId()
    for block_index, (feed, file_name, chunk) in enumerate(_iter_file_chunks(batches)):
        compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
        block = {
            "feed": feed,
            "file": file_name,
            "part": partition_id,
            "place": block_index,
            "size": len(chunk),
            "crc": zlib.crc32(chunk),
            "shift": _crc_shift(len(chunk)),
            "deflated": compressor.compress(chunk)
            + compressor.flush(zlib.Z_SYNC_FLUSH),
        }
        yield pa.RecordBatch.from_pylist([block])


def _crc_shift(num_bytes: int) -> int:
    """Return the polynomial x^(8 * num_bytes) that multiplies a CRC-32 when bytes are appended."""
    return zlib.crc32(bytes(num_bytes), 0x7FFFFFFF) ^ 0xFFFFFFFF


def _combine_crc32(crc1: int, crc2: int, shift: int) -> int:
    """Return the CRC-32 of two concatenated chunks, given their CRCs and the second's `shift`."""
    for bit in reversed(range(32)):
        crc2 ^= crc1 * (shift >> bit & 1)
        crc1 = (crc1 >> 1) ^ (_CRC_POLYNOMIAL * (crc1 & 1))
    return crc2


def _write_zips(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for feed, feed_blocks in groupby(blocks, itemgetter("feed")):
        name = _archive_name(feed)
        with SharedFolder(folder).create(name) as stream:
            file_groups = groupby(feed_blocks, itemgetter("file"))
            members = [
                _write_member(stream, file_name, file_blocks)
                for file_name, file_blocks in file_groups
            ]
            # Closing the archive writes the central directory.
            with zipfile.ZipFile(stream, "w") as archive:
                archive.filelist.extend(members)
        yield pa.record_batch({"feed": [feed], "archive_name": [name]})


def _write_member(
    stream: pa.NativeFile, file_name: str, blocks: Iterator[dict]
) -> zipfile.ZipInfo:
    """Write a member's header, blocks and data descriptor directly, as zipfile would recompress."""
    member = zipfile.ZipInfo(file_name)
    member.compress_type, member.flag_bits = zipfile.ZIP_DEFLATED, _DATA_DESCRIPTOR_FLAG
    member.header_offset, member.external_attr, member.CRC = (
        stream.tell(),
        0o600 << 16,
        0,
    )
    stream.write(member.FileHeader(zip64=True))
    for block in blocks:
        member.compress_size += stream.write(block["deflated"])
        member.file_size += block["size"]
        member.CRC = _combine_crc32(member.CRC, block["crc"], block["shift"])
    member.compress_size += stream.write(_FINAL_DEFLATE_BLOCK)
    sizes = member.compress_size, member.file_size
    stream.write(struct.pack("<4sLQQ", b"PK\x07\x08", member.CRC, *sizes))
    return member
