"""Tests for repeated-substring removal against a brute-force sliding-window count."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import bwt, queries
from loglens.llm.suffix_dedup import remove_repeats
from loglens.sources.tables import read_table
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted,
    generate_text,
    remove_repeated_substrings,
)


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes),
    st.integers(1, 25),
)
def test_bwt_lcp_matches_sorted_rotations(data, threshold):
    cyclic_data = data * (threshold + 1)
    rotations = sorted(
        cyclic_data[start : start + threshold] for start in range(len(data))
    )
    values = np.frombuffer(data, np.uint8)
    suffix_array = bwt.suffix_array(values, threshold)
    assert [
        cyclic_data[start : start + threshold] for start in suffix_array
    ] == rotations
    expected_lcp = [len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])]
    assert bwt.bounded_lcp(values[suffix_array - 1], threshold).tolist() == [
        0,
        *expected_lcp,
    ]


def assert_matches_reference(spark, texts, **options):
    rows = collect_sorted(remove_repeats(make_documents_df(spark, texts), **options))
    expected = remove_repeated_substrings(texts, options.get("min_length", 400))
    for text, row, (spans, kept_bytes) in zip(texts, rows, expected, strict=True):
        assert (row.removed_spans, row.kept_bytes) == (spans, kept_bytes)
        assert row.n_bytes - row.n_removed == len(kept_bytes)
        assert (row.text is None) == (text is None)
    return rows


def test_removes_repeats_at_threshold_within_and_across_documents(spark):
    ascii_text = generate_text("edge", 400).encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:400]
    too_short = ascii_text[500:899]
    split_text = ascii_text[1000:1600]
    passage = generate_text("passage", 120)
    long_text = generate_text("long", 20_000)
    texts = [
        f"é{at_threshold}é",
        f"©{at_threshold}è",
        *(f"{delimiter}{too_short}{delimiter}" for delimiter in "12"),
        *(split_text[:300], split_text[300:], split_text),
        f"{passage} again {passage}",
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}"
            for n in range(1, 6)
        ),
        *(long_text, replace_random_words(long_text, 0, 200)),
        *[generate_text("copy", 90)] * 3,
        *("x" * 400, "y" * 401, "short copy", "short copy"),
        *EDGE_CASE_TEXTS,
    ]
    rows = assert_matches_reference(spark, texts)
    # In the first two texts, the repeat includes one byte of the multi-byte character on each side.
    assert [(len(row.kept_bytes), row.text) for row in rows[:2]] == [(2, "")] * 2


def test_groups_exceeding_block_size_match_reference(spark):
    passage = generate_text("passage", 30)
    texts = [
        f"{generate_text(n // 2, 5)} {replace_random_words(passage, n, n % 2)} {generate_text(-n, 8)}"
        for n in range(120)
    ]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_reference(
            spark, [*texts, "ab" * 500], min_length=60, max_group_bytes=300
        )


@pytest.mark.parametrize("min_length", [1, 24])
def test_removes_repeats_within_periodic_texts(spark, min_length):
    rng = random.Random(0)

    def make_periodic_text():
        return "".join(rng.choices("abcdé", k=rng.randint(1, 12))) * rng.randint(1, 8)

    texts = [
        "".join(make_periodic_text() for _ in range(rng.randint(0, 3)))
        for _ in range(3000)
    ]
    assert_matches_reference(spark, [*texts, "xyz"], min_length=min_length)


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError, match="must fit"):
        remove_repeats(make_documents_df(spark, []), min_length=0)


def test_repeat_removal_query_matches_reference_on_sample_data(spark, small_data_dir):
    docs = collect_sorted(read_table(spark, small_data_dir, "documents"))
    rows = collect_sorted(queries.repeat_removal(spark, small_data_dir))
    for doc, row, (spans, kept_bytes) in zip(
        docs, rows, remove_repeated_substrings([d.text for d in docs]), strict=True
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        boundaries = [0, *(boundary for span in spans for boundary in span), size]
        parts = [
            doc.text.encode()[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        text = "".join(part.decode(errors="ignore") for part in parts)
        assert row == (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
            text,
        )


def test_repeat_removal_query_returns_deduplicated_text(spark, tmp_path):
    passage = generate_text("passage", 120)
    too_short = generate_text("short", 51)
    assert len(too_short.encode()) < 400 <= len(passage.encode())
    unchanged_texts = [
        generate_text("clean", 200),
        f"({too_short})",
        f"[{too_short}]",
        "",
        None,
    ]
    docs_df = make_documents_df(
        spark, [f"({passage})", f"[{passage}]", *unchanged_texts]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeat_removal(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert [row.text for row in collect_sorted(result_df)] == [
        "()",
        "[]",
        *unchanged_texts[:-1],
        "",
    ]
