"""Queries that run the corpus operators with production settings on a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from stopwise.llm import sentence_pieces
from stopwise.llm.embedding_copies import cluster_duplicate_embeddings
from stopwise.llm.fertility import apply_quality_rules
from stopwise.llm.license_templates import FAMILY_TEMPLATES
from stopwise.llm.licenses import scan_licenses
from stopwise.llm.near_copies import cluster_near_duplicates
from stopwise.llm.neighbours import NeighbourModel, fit_neighbours, score_by_neighbours
from stopwise.llm.packing import pack_sequences
from stopwise.llm.passages import remove_repeated_passages
from stopwise.llm.token_counts import count_tokens
from stopwise.llm.token_shards import read_segments, write_token_shards
from stopwise.scratch import create_temp_dir

CONTEXT_TOKENS = 2048
QUALITY_SCORE_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the quarter of document ids held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_model(spark: SparkSession, data_dir: str) -> NeighbourModel:
    """Fit a classifier for `labels.quality` on the documents that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    documents = read_table(spark, data_dir, "documents")
    return fit_neighbours(
        documents, train_labels.selectExpr("doc_id", "quality AS label")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    whitespace_pattern = r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary shards, then read back each segment and checksum its ids."""
    output_dir = str(create_temp_dir(spark))
    write_token_shards(
        read_table(spark, data_dir, "documents"), output_dir, length=CONTEXT_TOKENS
    )
    return (
        read_segments(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return sentence_pieces.encode(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality from its nearest labelled neighbours."""
    documents = read_table(spark, data_dir, "documents")
    return score_by_neighbours(documents, fit_quality_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "similarity",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base and fertility metrics, and whether it passes the quality rules."""
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    fertility_cols = (
        "script",
        "chars_per_token",
        "byte_share",
        "token_entropy",
        "entropy_ratio",
    )
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *base_cols, "kept", "reason", *fertility_cols)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, and list each piece with a checksum of its ids."""
    documents = read_table(spark, data_dir, "documents")
    return explode_packed_pieces(pack_sequences(documents, length=CONTEXT_TOKENS)).drop(
        "ids"
    )


def explode_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's `ids` and their checksum."""
    piece_ids = expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, with positions for the 4 main families."""
    family_names = [template.name for template in FAMILY_TEMPLATES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda m: m.template.isin(family_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        "labels",
        "score",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster at a cosine threshold of 0.95."""
    return cluster_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))
