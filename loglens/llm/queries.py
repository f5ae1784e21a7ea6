"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    bpe,
    html_text,
    licences,
    line_dedup,
    near_dedup,
    packing,
    quality,
    suffix_dedup,
    warc,
)
from loglens.llm.vocabulary import load_vocabulary, tokenizer_path
from loglens.sources.scratch import new_scratch_path
from loglens.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    vocabulary = load_vocabulary(tokenizer_path(BYTE_VOCABULARY))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and quality model."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Encode, split and pack documents; return each piece's position, checksum and token ids."""
    vocabulary = load_vocabulary(tokenizer_path(WORD_VOCABULARY))
    encoded = bpe.encode(docs, vocabulary).select("doc_id", "token_ids")
    pieces = packing.split_into_pieces(encoded, END_OF_DOCUMENT_ID)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack_pieces(pieces, expected_rows=docs.count()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are boilerplate within its source."""
    cleaned = line_dedup.drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it is the one of them to keep."""
    clustered = near_dedup.with_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    is_representative = (F.col("doc_id") == F.col("class_id")).alias("kept")
    return clustered.select("doc_id", "class_id", "class_size", is_representative)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings; return removal counts and the remaining text and its digest.

    The digest covers all remaining bytes. The text omits any character split by a removed span,
    and is empty for null input.
    """
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    model = licences.fit_licence_model(licences.sample_background(docs))
    return licences.scan_licences(docs, model).select(
        "doc_id", "licence", "families", "findings"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the records back and return their metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
