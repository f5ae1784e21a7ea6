"""Tests for winnowing fingerprints against a brute-force sliding-window reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.llm import winnowing
from loglens.llm.hashing import rolling_hashes
from loglens.llm.ragged import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted,
    generate_text,
)


def reference_fingerprints(data, gram, window):
    starts = range(max(len(data) - gram + 1, 1) if data else 0)
    ngrams = [
        np.frombuffer(data[pos : pos + gram].ljust(gram, b"\0"), np.uint8)
        for pos in starts
    ]
    hashes = [int(rolling_hashes(values, gram)[0]) >> 32 for values in ngrams]
    windows = [
        starts[pos : pos + window] for pos in starts[: max(len(starts) - window + 1, 1)]
    ]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


def choices(texts, gram, window):
    hashes, positions = winnowing.winnow(
        Ragged.of_bytes(pa.array(texts, pa.binary())), gram, window
    )
    return [
        list(zip(hashes[n].tolist(), positions[n].tolist())) for n in range(len(texts))
    ]


@given(
    st.lists(st.text("ab", max_size=30).map(str.encode), max_size=4),
    st.integers(1, 7),
    st.integers(1, 7),
)
def test_selects_rightmost_minimum_hash_per_window(texts, gram, window):
    assert choices(texts, gram, window) == [
        reference_fingerprints(text, gram, window) for text in texts
    ]


@given(
    st.binary(min_size=40, max_size=40), st.lists(st.binary(), min_size=4, max_size=4)
)
def test_shared_passage_of_guaranteed_length_yields_aligned_fingerprint(
    passage, padding
):
    texts = [padding[0] + passage + padding[1], padding[2] + passage + padding[3]]
    left, right = choices(texts, winnowing.GRAM_BYTES, winnowing.WINDOW_GRAMS)
    shift = len(padding[2]) - len(padding[0])
    assert {(hash_value, pos + shift) for hash_value, pos in left} & set(right)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    for row in winnowing.with_fingerprints(
        make_documents_df(spark, EDGE_CASE_TEXTS)
    ).collect():
        actual = zip(
            np.frombuffer(row.fingerprint, winnowing.HASH_TYPE).tolist(), row.positions
        )
        assert list(actual) == reference_fingerprints((row.text or "").encode(), 16, 25)


def test_similarity_distinguishes_identical_edited_and_unrelated_texts(spark):
    text = generate_text(0, 100_000)
    docs_df = winnowing.with_fingerprints(
        make_documents_df(
            spark,
            [text, replace_random_words(text, 0, 2000), generate_text(1, 500), None],
        )
    )
    original_fingerprint = F.lit(collect_sorted(docs_df)[0].fingerprint)
    similarity_df = docs_df.select(
        "doc_id",
        winnowing.fingerprint_similarity(
            F.col("fingerprint"), original_fingerprint
        ).alias("to_first"),
        winnowing.fingerprint_similarity(
            F.col("fingerprint"), F.lit(None).cast("binary")
        ).alias("to_nothing"),
    )
    identical, edited, unrelated, null_doc = collect_sorted(similarity_df)
    assert (
        identical.to_first == 1
        and 0.8 < edited.to_first < 0.95
        and unrelated.to_first < 0.01
    )
    assert (null_doc.to_first, null_doc.to_nothing, identical.to_nothing) == (0, 1, 0)
