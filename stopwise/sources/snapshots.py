"""Decode GTFS Realtime snapshots (one protobuf message per row) on the executors."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from stopwise.operators.keyed import deduplicate_by_id
from stopwise.sources import protocol

# Pickle the decoder modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(protocol)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK, EMPTY, CORRUPT = "ok", "empty", "corrupt"
SNAPSHOT_KEY = ("authority", "fetch_id")

# Parsed messages use many times their serialized size in memory, so parse about this much at a time.
_DECODE_BATCH_BYTES = 1 << 20


def payload_types() -> dict[str, str]:
    """Return the SQL type of each field of a decoded entity by name, excluding `id`."""
    entity_schema = from_arrow_type(protocol.arrow_type("FeedEntity"))
    return {
        field.name: field.dataType.simpleString()
        for field in entity_schema
        if field.name != "id"
    }


def decode_feed(snapshots: DataFrame, with_entities: bool = True) -> DataFrame:
    """Deduplicate snapshots and replace `content` with the decoded message fields.

    `outcome` is `ok`, `empty` (no bytes) or `corrupt` (invalid message). A failed snapshot has null
    `header`, `entity_count` and `entity` columns and does not affect other rows. Unset fields are
    null and explicit zeros are preserved. `with_entities=False` skips most of the decoding work.
    """
    schema = StructType(
        [field for field in snapshots.schema if field.name != "content"]
    )
    schema.add("outcome", "string").add("entity_count", "long")
    schema.add("header", from_arrow_type(protocol.arrow_type("FeedHeader")))
    if with_entities:
        schema.add("entity", from_arrow_type(protocol.arrow_type("FeedEntity[]")))
    decode = partial(_decode_batches, with_entities=with_entities)
    if with_entities:
        return deduplicate_by_id(snapshots, "fetch_id").mapInArrow(decode, schema)
    return snapshots.mapInArrow(decode, schema).distinct()


def explode_entities(decoded: DataFrame) -> DataFrame:
    """Explode decoded snapshots to one row per entity, adding the `rt_entities` columns.

    A snapshot without entities produces one row with null entity columns. When stored in this
    form, each payload column can be read on its own, which an array of entities does not allow.
    """
    exploded = decoded.select(
        "*", posexplode_outer("entity").alias("entity_pos", "one")
    )
    return exploded.selectExpr(
        *decoded.drop("entity").columns,
        "entity_pos",
        "header.timestamp AS feed_timestamp",
        "one.id AS entity_id",
        *(f"one.{name}" for name in payload_types()),
    )


def first_row_per_snapshot(exploded: DataFrame) -> DataFrame:
    """Return the first row of each snapshot in the output of `explode_entities`."""
    return exploded.where("entity_pos IS NULL OR entity_pos = 0")


def extract_entities(decoded: DataFrame) -> DataFrame:
    """Return the entities of decoded snapshots as `rt_entities` rows."""
    metadata_cols = (
        "fetch_id",
        "entity_pos",
        "authority",
        "endpoint",
        "fetched_at",
        "feed_timestamp",
    )
    entities = explode_entities(decoded).where("entity_pos IS NOT NULL")
    return entities.select(*metadata_cols, "entity_id", *payload_types())


def _decode_batches(
    batches: Iterator[pa.RecordBatch], with_entities: bool
) -> Iterator[pa.RecordBatch]:
    parse = protocol.message_parser()
    for batch in batches:
        sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy()
        _, starts = np.unique(sizes.cumsum() // _DECODE_BATCH_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            chunk = batch.slice(start, end - start)
            contents = chunk["content"].to_pylist()
            messages = [parse(content) if content else None for content in contents]
            entities = [
                None if message is None else message.entity for message in messages
            ]
            headers = [
                m.header if m is not None and m.HasField("header") else None
                for m in messages
            ]
            outcomes = [
                OK if message is not None else CORRUPT if content else EMPTY
                for message, content in zip(messages, contents)
            ]

            columns = {
                name: chunk[name] for name in chunk.schema.names if name != "content"
            }
            columns["outcome"] = pa.array(outcomes, pa.string())
            counts = [
                None if entity_list is None else len(entity_list)
                for entity_list in entities
            ]
            columns["entity_count"] = pa.array(counts, pa.int64())
            columns["header"] = protocol.to_arrow(headers, "FeedHeader")
            if with_entities:
                columns["entity"] = protocol.to_arrow(entities, "FeedEntity[]")
            yield pa.record_batch(columns)
