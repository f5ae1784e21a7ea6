"""Test every operator on empty input, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm import (
    bpe,
    html_text,
    licences,
    line_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    suffix_dedup,
    warc,
    winnowing,
)
from loglens.llm.vocabulary import load_vocabulary, tokenizer_path
from loglens.sources.scratch import new_scratch_path
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

ROWS = [
    *[(1, generate_text(1, 90), "xx", "site", 1)] * 3,
    (1, generate_text(2, 90), "xx", "site", 1),
    (None, generate_text(3, 90), None, None, None),
    (2, None, None, "site", None),
    (3, "", "xx", None, 0),
    (None, None, None, None, None),
]
INTERNAL_COLUMN_NAMES = (
    "key value id data node lines record site found_key Found_Value number ids a.b"
)
OUTPUT_COLUMN_NAMES = (
    "class_id n_tokens N_Words n_lines n_removed fingerprint findings offset payload"
)


def encode(docs):
    vocabulary = load_vocabulary(tokenizer_path(queries.BYTE_VOCABULARY))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def judge(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return quality.score_quality(docs, quality.fit_quality_model(docs, labels_df))


def scan(docs):
    return licences.scan_licences(
        docs, licences.fit_licence_model(licences.sample_background(docs))
    )


def archive(docs):
    archive_dir = new_scratch_path(docs.sparkSession)
    warc.write_archives(docs, archive_dir, "doc_id", "source", "text")
    return warc.read_archives(docs.sparkSession, archive_dir).withColumnRenamed(
        "page_id", "doc_id"
    )


# Name -> (operator, SQL predicate on its output, expected number of matches when run on ROWS).
OPERATORS = {
    "bpe": (encode, "n_tokens = 0", 3),
    "near duplicates": (near_dedup.with_duplicate_classes, "class_size = 3", 6),
    "html": (lambda docs: html_text.extract_main_text(docs, "text"), "n_chars = 0", 3),
    "quality": (judge, "kept", 5),
    "packing": (
        lambda docs: packing.pack_pieces(packing.split_into_pieces(encode(docs), 0)),
        "length = 1",
        3,
    ),
    "licences": (scan, "licence = 'unknown'", 8),
    "fingerprints": (winnowing.with_fingerprints, "length(fingerprint) = 0", 3),
    "warc": (archive, "payload_bytes = 0", 3),
    "lines": (line_dedup.drop_boilerplate, "n_lines_removed = 8", 3),
    "repeats": (suffix_dedup.remove_repeats, "n_removed > 0 AND text = ''", 3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, *_ = OPERATORS[name]
    assert (
        operator(spark.createDataFrame([], DOCUMENT_SCHEMA).coalesce(1)).collect() == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_with_nulls_duplicates_and_column_name_collisions(spark, name):
    operator, predicate, expected_matches = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, DOCUMENT_SCHEMA).coalesce(2)
    colliding_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES.split(), *OUTPUT_COLUMN_NAMES.split()], F.lit("mine")
    )
    result_df = operator(docs.withColumns(colliding_columns))
    rows = result_df.withColumn("meets", F.expr(predicate)).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    assert sum(bool(row.meets) for row in rows) == expected_matches
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if operator is not archive:
        assert all(
            row[column] == "mine"
            for row in rows
            for column in INTERNAL_COLUMN_NAMES.split()
        )
