"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir)`. Its output is written as Parquet to the cluster's
shared directory and read back by the next stage, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from stopwise.llm.fertility import apply_quality_rules
from stopwise.llm.near_copies import drop_near_duplicates
from stopwise.llm.neighbours import score_by_neighbours
from stopwise.llm.packing import pack_sequences
from stopwise.llm.passages import remove_repeated_passages
from stopwise.llm.queries import (
    CONTEXT_TOKENS,
    QUALITY_SCORE_THRESHOLD,
    explode_packed_pieces,
    fit_quality_model,
    read_table,
)
from stopwise.scratch import StagingArea, create_temp_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their token fertility range.

    Documents with null or empty text are dropped. Nulls in other columns and duplicate rows do not
    affect filtering.
    """
    return _filter_docs(docs, apply_quality_rules, col("kept"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest-neighbour quality score is below `QUALITY_SCORE_THRESHOLD`.

    Training examples come from the full corpus in `sf_dir`, because few negative examples pass the
    quality rules. If there are no labelled examples, all documents are retained. Otherwise those
    with null or empty text are dropped; nulls in other columns and duplicate rows do not affect
    filtering.
    """
    model = fit_quality_model(spark, sf_dir)
    if not len(model.labels):
        return docs
    return _filter_docs(
        docs,
        lambda df: score_by_neighbours(df, model),
        col("score") >= QUALITY_SCORE_THRESHOLD,
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows are deduplicated by id. Documents with no words or a null id are retained.
    """
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and update `n_chars` if present.

    Rows are deduplicated by id. Every document is retained, even if all of its text is removed.
    """
    deduplicated = remove_repeated_passages(_wrap_rows(docs))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = col("n_removed") > 0
        row = row.withField(
            "n_chars", when(is_modified, text_length).otherwise(col("row.n_chars"))
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and position.

    Rows are deduplicated by id. Null or empty text yields only the end-of-text token.
    """
    return explode_packed_pieces(pack_sequences(docs, length=CONTEXT_TOKENS))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels`.

    Empty input produces an empty result. The output files persist until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    output_path = str(create_temp_dir(spark) / final_stage_name)
    with StagingArea(spark) as staging:
        for _, stage in cleaning_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, plus a `row` struct that preserves the original columns."""
    input_cols = (name for name in ("doc_id", "text", "lang") if name in docs.columns)
    return docs.select(*input_cols, struct("*").alias("row"))


def _filter_docs(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    return score_fn(_wrap_rows(docs)).filter(condition).select("row.*")
