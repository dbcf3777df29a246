"""The DataFrame steps that the corpus operators share."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.arrays import group_batches_by_key
from stopwise.llm.words import split_batches_by_text_size
from stopwise.operators.keyed import skew_safe_lookup

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]
PartitionFunc = Callable[..., Iterator[Columns]]

MAX_PARTITIONS_CONF = "spark.stopwise.maxPartitions"

_MAX_PARTITIONS = 200_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def unique_column_name(rows: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `rows` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def total_text_bytes(docs: DataFrame) -> int:
    """The bytes of all texts together."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def estimate_num_buckets(rows: DataFrame, size: int, size_each: int) -> int:
    """The session's number of shuffle partitions, or more if `size` calls for it."""
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-size // size_each))


def estimate_num_partitions(rows: DataFrame, size: int, size_each: int) -> int:
    """As `buckets_for`, up to what one shuffle can keep track of. Beyond it, tasks get longer."""
    most = int(rows.sparkSession.conf.get(MAX_PARTITIONS_CONF, str(_MAX_PARTITIONS)))
    return min(estimate_num_buckets(rows, size, size_each), most)


def ensure_min_parallelism(docs: DataFrame) -> DataFrame:
    """Deal out documents that fill fewer partitions than there are cores. Others do not move."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores) if docs.rdd.getNumPartitions() < cores else docs


def bounded_sample(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """At most `limit` rows, chosen by a hash of their id, so the same ones in every run."""
    draw = pmod(xxhash64(id_column), 1 << 62) / (1 << 62)
    likely = rows.where(draw * rows.count() <= 2 * limit + 100)
    return likely.orderBy(draw, id_column).limit(limit)


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Make one row of those that share an id: the one with the greatest `content`.

    Rows without an id are one row if their content is equal. Repeats are found on the ids alone,
    so the contents of a table that has none are not shuffled.
    """
    repeated = (
        rows.groupBy(col(id_column).alias("repeated_id")).count().where("count > 1")
    )
    if not repeated.count():
        return rows
    wrapped = rows.select(
        col(id_column).alias("id"),
        col(content).alias("content"),
        struct("*").alias("row"),
    )
    marked = skew_safe_lookup(wrapped, repeated, expr("id <=> repeated_id"))
    chosen = (
        marked.where("count IS NOT NULL")
        .groupBy("id", expr("if(id IS NULL, sha2(cast(content AS string), 256), NULL)"))
        .agg(expr("max_by(row, struct(content, cast(row AS string))) AS row"))
    )
    return (
        marked.where("count IS NULL")
        .select("row")
        .union(chosen.select("row"))
        .select("row.*")
    )


def map_columns(
    rows: DataFrame, task: PartitionFunc, schema: str, **arguments
) -> DataFrame:
    """Run `task(batches, **arguments)` on each partition that has rows. It yields columns by name.

    A column of `schema` that it leaves out is null in those rows.
    """
    _limit_arrow_batch_size(rows)
    fields = StructType.fromDDL(schema)
    run = partial(_run, partial(task, **arguments), to_arrow_schema(fields))
    run.__name__ = task.__name__
    return rows.mapInArrow(run, fields)


def map_buckets(
    rows: DataFrame, buckets: int, task: PartitionFunc, schema: str, **arguments
) -> DataFrame:
    """Shuffle the rows by their `bucket`, or else by `doc_id`, and run `task` on each bucket.

    A bucket is sized for a worker's memory, so a large corpus has more buckets than a shuffle can
    have partitions. Spark then sorts each partition, on disk if need be, and its task takes one
    bucket after the other.
    """
    partitions = min(buckets, estimate_num_partitions(rows, buckets, 1))
    destination = coalesce("bucket", pmod(F.hash("doc_id"), buckets))
    dealt = rows.repartitionById(partitions, destination).withColumn(
        "destination", destination
    )
    if partitions < buckets:
        dealt = dealt.sortWithinPartitions("destination")

    def run(batches: Batches) -> Iterator[Columns]:
        for bucket in group_batches_by_key(batches, "destination"):
            yield from task(bucket, **arguments)

    run.__name__ = task.__name__
    return map_columns(dealt, run, schema)


def annotate_docs(
    docs: DataFrame,
    task: PartitionFunc,
    schema: str,
    also: Mapping[str, str] | None = None,
    **arguments,
) -> DataFrame:
    """Add the columns that `task(chunks, **arguments)` yields for each chunk of rows.

    Only `text` goes to Python, and the columns that `also` lists by the names they get there. The
    new columns replace any of the same name.
    """
    _limit_arrow_batch_size(docs)
    fields = StructType.fromDDL(schema)
    results = partial(_run, partial(task, **arguments), to_arrow_schema(fields))

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in results(
            split_batches_by_text_size(map(pa.RecordBatch.from_struct_array, arrays))
        ):
            yield batch.to_struct_array()

    run.__name__ = task.__name__
    # Without the mark, a filter on the new columns would get its own copy of the call.
    function = arrow_udf(run, fields).asNondeterministic()
    others = (col(column).alias(name) for name, column in (also or {}).items())
    given = struct(col("text").cast("string").alias("text"), *others)
    found = unique_column_name(docs, "annotations")
    return (
        docs.withColumn(found, function(given))
        .withColumns({name: col(found)[name] for name in fields.names})
        .drop(found)
    )


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Send Python small batches, unless the session has chosen a size itself.

    Spark's default suits short rows. With whole documents, it has every task hold several copies
    of tens of megabytes outside the heap.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def _run(task: PartitionFunc, schema: pa.Schema, batches: Batches) -> Batches:
    batches = iter(batches)
    if (first := next(batches, None)) is not None:
        _release_unused_memory()
        for columns in task(chain([first], batches)):
            size = len(next(iter(columns.values())))
            absent = {
                f.name: pa.nulls(size, f.type) for f in schema if f.name not in columns
            }
            yield pa.record_batch(columns | absent, schema=schema)
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and each allocator would keep the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
