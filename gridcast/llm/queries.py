"""Queries that run each operator on a full table in a folder, hashing large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    credentials,
    decontamination,
    language,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    token_files,
    toxicity,
    warc,
)
from gridcast.llm.corpus import in_fold, ensure_min_partitions, read_table, whole_text
from gridcast.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from gridcast.sources.storage import create_scratch_folder

_STRONG_KINDS = ("assign", "access", "hex")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return one row per capture."""
    archive_folder = create_scratch_folder(spark, "archive")
    warc.write_pages(
        ensure_min_partitions(read_table(spark, folder, "pages")), archive_folder
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_folder, payloads=False)
    )

    def extract_page_id(metadata_col: str) -> Column:
        return warc.get_metadata_field(F.col(metadata_col), "page-id").cast("long")

    return captures.select(
        extract_page_id("metadata").alias("page_id"),
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        F.when(
            F.col("record_type") == "revisit", extract_page_id("content.metadata")
        ).alias("refers_to"),
        "url",
        F.size("requests").alias("n_requests"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained with a 25% holdout."""
    held_out = in_fold(2, 4)
    identifier = language.train_identifier(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identifier.predict(_read_documents(spark, folder))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus all spans, linked ones too.

    A strong finding spans its whole match, so the span of an assignment starts at the name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column, index: Column) -> Column:
        rank = F.array_position(F.lit(list(_STRONG_KINDS)), finding["kind"])
        start = F.when(rank > 0, finding["match_start"]).otherwise(finding["start"])
        text = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(start, rank == 0, rank, index, text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["text"], ","
        )

    return credentials.scan_credentials(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*_STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarise the removed and kept bytes per document."""
    n_bytes = F.octet_length(whole_text()).cast("long")
    return repeats.remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it matches."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to compressed files, read them back and summarise each document."""
    output_folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_tokens(
        docs, output_folder, resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    decoded = token_files.read_tokens(spark, output_folder)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-bigram similarity threshold of 80%."""
    settings = near_duplicates.SimilaritySettings(shingle_words=2)
    return near_duplicates.find_duplicate_clusters(
        _read_documents(spark, folder), settings
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
