"""Tests for best-fit bin packing against a linear-search reference implementation."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import packing, queries
from loglens.llm.vocabulary import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import settings


def reference_offsets(sizes, capacity, max_open_bins):
    bin_loads = []
    for size in sizes:
        candidates = [load for load in bin_loads if load + size <= capacity]
        if candidates or len(bin_loads) == max_open_bins:
            bin_loads.remove(max(candidates or bin_loads))
        offset = max(candidates, default=0)
        if offset + size < capacity:
            bin_loads.append(offset + size)
        yield offset


def get_sequence_lengths(rows, capacity=packing.SEQUENCE_TOKENS):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_selects_best_fit_and_closes_fullest_bin(sizes, max_open_bins):
    packer = packing.BestFitPacker(20, max_open_bins)
    assert [packer.place(size)[1] for size in sizes] == list(
        reference_offsets(sizes, 20, max_open_bins)
    )
    assert packer.n_open <= max_open_bins


def test_packer_rejects_oversized_piece():
    with pytest.raises(ValueError, match="21 tokens"):
        packing.BestFitPacker(20, 1).place(21)


def test_splits_only_oversized_documents_and_preserves_tokens_in_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        "a " * 4095,
        generate_text(0, 50_000),
    ]
    packed_df = queries.packed_documents(make_documents_df(spark, texts)).cache()
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_df.unpersist()

    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    assert sorted(row[:5] for row in rows) == expected
    assert len(get_sequence_lengths(rows)) == len(sequences)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert row.offset in sequence.offsets


def test_multi_lane_packing_is_dense_and_independent_of_input_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.choice([7, rng.randint(1, 100)])) for n in range(6000)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        first, second = (
            sorted(packing.pack_pieces(df, capacity=100, open_bins=256).collect())
            for df in (pieces_df, pieces_df.orderBy(F.desc("doc_id")))
        )
    assert first == second
    lengths = get_sequence_lengths(first, capacity=100)
    assert len(lengths) <= 1.02 * sum(lengths) / 100


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, data_dir):
    lengths = get_sequence_lengths(queries.packed_pieces(spark, data_dir).collect())
    assert len(lengths) <= math.ceil(sum(lengths) / packing.SEQUENCE_TOKENS) + 1


def test_placements_are_independent_of_shuffle_partition_count(spark):
    pieces_df = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 37 % 90 + 1 AS length"
    )

    def get_placements(n_partitions):
        conf = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
        with settings(spark, conf):
            packed_df = packing.pack_pieces(pieces_df, capacity=100, open_bins=25)
            rows = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
        assert len({row.task for row in rows}) == n_partitions
        return {row.doc_id: (row.sequence_id, row.offset) for row in rows}

    one_lane_per_partition = get_placements(6)
    assert len(set(one_lane_per_partition.values())) == 600
    assert get_placements(1) == get_placements(4) == one_lane_per_partition
