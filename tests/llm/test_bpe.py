"""Test BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loglens.llm import bpe, queries
from loglens.llm.pair_index import MergeTable, apply_merges
from loglens.llm.ragged import Ragged
from loglens.llm.vocabulary import (
    STABLE_UNICODE_RANGES,
    load_vocabulary,
    tokenizer_path,
)
from loglens.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def tokenizers(request):
    path = tokenizer_path(request.param)
    return load_vocabulary(path), Tokenizer.from_file(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_token_ids(texts, vocabulary, tokenizer):
    actual = bpe.encode_block(pa.array(texts, pa.string()), vocabulary).to_pylist()
    mismatches = [
        text
        for text, ids in zip(texts, actual)
        if ids != packed(reference_token_ids(tokenizer, text))
    ]
    assert len(actual) == len(texts) and not mismatches


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    merges = MergeTable.of([(0, 0, 1), (1, 1, 2), (1, 0, 3)])
    merged = apply_merges(Ragged(np.zeros(11, int), np.array([0, 3, 4, 11])), merges)
    assert merged.to_lists().to_pylist() == [[3], [0], [2, 3]]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of([(1, 1, 2), (0, 0, 1)])


def test_rejects_unsupported_options_that_affect_token_ids(tmp_path):
    config = json.loads(Path(tokenizer_path(queries.BYTE_VOCABULARY)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        load_vocabulary(str(tmp_path / "tokenizer.json"))


@settings(max_examples=150)
@given(st.lists(st.text() | st.text("ast'lr \n\t1.é́\x1c\x85Σ"), max_size=6))
def test_token_ids_match_reference_for_arbitrary_text(tokenizers, texts):
    assert_same_token_ids(texts, *tokenizers)


def test_token_ids_match_reference_for_stable_unicode_ranges(tokenizers):
    characters = [
        chr(code)
        for low, high in STABLE_UNICODE_RANGES
        for code in range(low, high + 1)
    ]
    assert_same_token_ids([f"Q{c} 1{c}.{c}  {c}" for c in characters], *tokenizers)
    assert_same_token_ids(["\u0301".join(characters)], *tokenizers)


def test_whitespace_only_blocks_preserve_row_alignment(tokenizers):
    assert_same_token_ids(
        ["first", " " * 600_000, "", "\n" * 600_000, "last"], *tokenizers
    )


def test_round_trips_edge_case_and_very_long_texts(spark):
    path = tokenizer_path(queries.BYTE_VOCABULARY)
    vocabulary = load_vocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000), "z" * 200_000]
    rows = collect_sorted(
        bpe.decode(bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary)
    )
    for text, row in zip(texts, rows, strict=True):
        ids = reference_token_ids(tokenizer, text)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            packed(ids),
            len(ids),
            text or "",
        )


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids():
    path = tokenizer_path(queries.BYTE_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    sequences = [
        [],
        [50256, 10**6, 64],
        *np.random.default_rng(0).integers(90, 260, (200, 5)).tolist(),
    ]
    actual = bpe.decode_block(
        pa.array(map(packed, sequences)), load_vocabulary(path).token_bytes
    )
    assert actual.to_pylist() == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_query_returns_digests_of_token_ids_and_text(spark, small_data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_VOCABULARY))
    docs = collect_sorted(read_table(spark, small_data_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted(queries.bpe_round_trip(spark, small_data_dir)), strict=True
    ):
        ids = reference_token_ids(tokenizer, doc.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), doc.text.encode())
        ]
        assert row == (doc.doc_id, len(ids), *digests)
