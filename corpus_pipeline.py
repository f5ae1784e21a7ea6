"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns, recomputing `n_chars` where the text has changed. Empty input produces empty output; see
the operator docstrings for how other edge cases are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import line_dedup, near_dedup, quality, suffix_dedup
from loglens.llm.queries import packed_documents
from loglens.llm.tables import stored, materialize_result
from loglens.sources.tables import read_table

# Targets duplicate passages of over 50 words, assuming an average word length of three letters.
MIN_PASSAGE_BYTES = 200


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects the input from column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def _unwrap_with_new_text(rewritten_df: DataFrame, was_modified: Column) -> DataFrame:
    """Flatten the `row` struct with the updated text, dropping modified rows that are now blank."""
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = rewritten_df.schema["row"].dataType.names
    valid_df = rewritten_df.where(~was_modified | F.col("text").rlike(r"\S"))
    return valid_df.select(
        *[updates.get(name, F.col("row")[name]).alias(name) for name in columns]
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a tree model trained on the `labels` table."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(_wrap_rows(docs, "text"), model)
        .where("kept")
        .select("row.*")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that become blank."""
    cleaned_df = line_dedup.drop_boilerplate(_wrap_rows(docs, "source", "text"))
    return _unwrap_with_new_text(cleaned_df, F.col("n_lines_removed") > 0)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once and drop documents that become blank."""
    deduped_df = suffix_dedup.remove_repeats(
        _wrap_rows(docs, "text"), min_length=MIN_PASSAGE_BYTES
    )
    return _unwrap_with_new_text(deduped_df, F.col("n_removed") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position."""
    return packed_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
