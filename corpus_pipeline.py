"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.corpus import ensure_min_partitions, read_table, unique_column_name
from gridcast.llm.credentials import redact_credentials
from gridcast.llm.decontamination import drop_contaminated
from gridcast.llm.near_duplicates import drop_near_duplicates
from gridcast.llm.packing import tokenize_into_pieces, pack_pieces
from gridcast.llm.tokens import WORD_TOKENIZER, resolve_tokenizer_path
from gridcast.llm.toxicity import train_toxicity
from gridcast.sources.storage import materialize_with_cleanup


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop those it flags."""
    docs = ensure_min_partitions(docs)
    return train_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the length changes. No rows are dropped."""
    original_length_col = unique_column_name(docs, "length")
    redacted_df = redact_credentials(
        ensure_min_partitions(docs).withColumn(original_length_col, F.length("text"))
    )
    new_length = F.length("text")
    n_chars = F.when(new_length != F.col(original_length_col), new_length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(
            ensure_min_partitions(docs), resolve_tokenizer_path(WORD_TOKENIZER)
        )
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Null and empty texts pass every filter and are packed as a single end token. Rows with the same
    ID and text are deduplicated in the second stage. An empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs
