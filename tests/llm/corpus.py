"""Test documents and helpers. All texts defined here, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import read_rows
from tests.comparison import records

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two\twords ",
    "Same line\nSame line\n \n \nSame line \nsame line\nSame line",
    "No\u00a0break, thin\u2009space and\u3000wide \u00a0  ones\u2003  \u0085 too",
    "Ünïcödé İstanbul ΟΔΥΣΣΕΥΣ straße cafe\u0301 \u0301 ǅ ﬁ ½ ٣",
    "日本語のテキストには空白がありません。" * 20,
    "Emoji 🚌🚋 and newer letters \U00010d50\U0001e4d0Ꟁ 1\U00011f50 x",
    "nul\x00byte and\x1f\x1c separators \x7f",
    "a<|endoftext|>b <|startoftext|>  <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "It's we'll 'RE don't ''s 12345 #*$%&|<> ... --",
    "a" * 30_000,
    "echo " * 3000,
    " " * 5000 + "x" + "\n" * 5000,
]


def generate_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random, vocabulary: int = 50
) -> list[str]:
    """Return a copy of `words` after `num_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        replacement = [f"x{rng.randrange(vocabulary)}"][: rng.randint(0, 3)]
        words[pos : pos + rng.randint(0, 1)] = replacement
    return words


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    """Load the sample documents and append two copies of each edge-case text."""
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    return texts | dict(enumerate(EDGE_CASE_TEXTS * 2, max(texts) + 1))


def table(rows: Mapping | Iterable[tuple]) -> pa.Table:
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, pair)) for pair in pairs], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(table(rows), "doc_id long, text string")


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' own column names, and one that needs quoting."""
    conflicting_names = (
        "annotations",
        "row",
        "id",
        "count",
        "group",
        "spans",
        "a.b",
        *extra_names,
    )
    return df.withColumns(dict.fromkeys(conflicting_names, lit("mine")))


def index_by_id(rows, key: str = "doc_id") -> dict[int, dict]:
    collected_rows = records(rows)
    rows_by_id = {row.pop(key): row for row in collected_rows}
    assert len(rows_by_id) == len(collected_rows)
    return rows_by_id
