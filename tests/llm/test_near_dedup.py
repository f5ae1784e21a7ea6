"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import near_dedup, prob_minhash, queries
from loglens.llm.components import connected_components
from loglens.llm.follower_pairs import compute_differences, find_candidate_pairs
from loglens.llm.hashing import GOLDEN_GAMMA, mix64
from loglens.llm.prob_minhash import Shingles
from loglens.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted,
    generate_text,
)

small_vocabulary_texts = st.lists(st.sampled_from("a b B ç".split()), max_size=30).map(
    " ".join
)


@given(small_vocabulary_texts, small_vocabulary_texts)
def test_probability_jaccard_matches_reference(left, right):
    x = corpus.count_shingles(left, 2)
    y = corpus.count_shingles(right, 2)
    actual = prob_minhash.probability_jaccard(
        Shingles.of(pa.array([left, right]), 2), 0, 1
    )
    assert actual == pytest.approx(corpus.probability_jaccard(x, y))


@settings(max_examples=500)
@given(
    small_vocabulary_texts,
    small_vocabulary_texts,
    small_vocabulary_texts,
    st.integers(1, 3),
)
def test_follower_differences_meet_required_overlap_at_threshold(
    leader, left, right, shingle_size
):
    shingles = Shingles.of(pa.array([leader, left, right]), shingle_size)
    threshold = prob_minhash.probability_jaccard(shingles, 1, 2)
    differences = [
        compute_differences(shingles, 0, follower, threshold) for follower in (1, 2)
    ]
    x, y = (Counter(dict(zip(tokens, weights))) for tokens, weights, _ in differences)
    assert (x & y).total() >= sum(
        required_overlap for *_, required_overlap in differences
    )


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(
        pa.array(["", "a b " * 30 + "c d e", generate_text(0, 300)]), 5
    )
    for row, signature in enumerate(prob_minhash.compute_signatures(shingles, 16)):
        seeds = shingles.hashes[row]
        random_bits = mix64(
            seeds + np.arange(1, 501, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        wait_times = (
            -np.log(((random_bits >> 32) + 0.5) / 2**32) / shingles.weights[row]
        )
        arrival_times, registers = (
            wait_times.cumsum(axis=0),
            (random_bits & 0xFFFFFFFF) * 16 >> 32,
        )
        min_indices = [
            np.where(registers == n, arrival_times, np.inf).min(axis=0).argmin()
            for n in range(16)
        ]
        assert signature.tolist() == seeds[min_indices].tolist()


def test_signatures_estimate_weighted_rather_than_set_similarity():
    shingles = Shingles.of(pa.array(["a " * 9000 + "b", "a " + "b " * 9000]), 1)
    left, right = prob_minhash.compute_signatures(shingles, 4096)
    similarity = prob_minhash.probability_jaccard(shingles, 0, 1)
    assert similarity < 0.3
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, n) for n in range(100, 199)),
        (500, 500),
        (150, 199),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert sorted(roots_df.collect()) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in range(101, 200)),
    ]


def test_clusters_copies_chains_borderline_groups_and_shared_passages(spark):
    base = generate_text("base", 150)
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 30_000)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], f"chain{step}", 1))
    numbers = [str(n) for n in range(14)]
    texts = [
        *(replace_random_words(base, n, n % 3 + 2) for n in range(60)),
        *(
            replace_random_words(replace_random_words(base, n, 6), -n, 1)
            for n in range(1, 5)
            for _ in range(2)
        ),
        *(f"{passage} {generate_text(n, 3 * n)}" for n in range(1, 25)),
        *[generate_text("copy", 40)] * 30,
        *chain,
        *(generate_text(f"own{n}", 30) + " buy now" * 300 for n in range(3)),
        *(" ".join(numbers[:n]) for n in (14, 12, 9)),
        long_text,
        replace_random_words(long_text, 0, 100),
        base.upper().replace(" ", " \t"),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    expected = corpus.find_duplicate_classes(texts)
    rows = collect_sorted(
        near_dedup.with_duplicate_classes(make_documents_df(spark, texts))
    )
    assert [(row.class_id, row.class_size) for row in rows] == [
        (n, expected.count(n)) for n in expected
    ]


def test_deduplicates_followers_that_do_not_match_their_leader(spark):
    # With one register per band, texts containing this passage land in the same LSH buckets as it.
    passage = generate_text("passage", 140)
    suffixes = [generate_text(n, 50) for n in range(8)]
    texts = [
        passage,
        *(
            f"{passage} {suffix} {last_word}"
            for suffix in suffixes
            for last_word in ("x", "y")
        ),
    ]
    coarse_settings = near_dedup.NearDuplicateSettings(n_bands=2, band_registers=1)
    deduplicated_df = near_dedup.drop_near_duplicates(
        make_documents_df(spark, texts), settings=coarse_settings
    )
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [
        0,
        *range(1, 17, 2),
    ]


def test_independently_edited_copies_are_not_candidate_pairs(spark):
    base = generate_text("base", 150, line_words=150)
    texts = [replace_random_words(base, n, n % 8 + 1) for n in range(400)]
    texts.append(f"{texts[7]} twin")
    base_shingles = corpus.count_shingles(base)
    below_threshold = [
        corpus.probability_jaccard(base_shingles, corpus.count_shingles(t)) < 0.8
        for t in texts
    ]
    followers_df = spark.createDataFrame(
        [
            (-1, base, n, text, n if below_threshold[n] else -1, below_threshold[n])
            for n, text in enumerate(texts)
        ],
        "leader long, leader_text string, node long, text string, root long, outsider boolean",
    )
    assert sum(below_threshold) > 200
    assert [
        row[:2] for row in find_candidate_pairs(followers_df, 5, 0.8).collect()
    ] == [(7, 400)]


def test_near_duplicate_query_matches_reference_on_sample_data(spark, small_data_dir):
    docs = collect_sorted(read_table(spark, small_data_dir, "documents"))
    expected_class_ids = [
        docs[n].doc_id
        for n in corpus.find_duplicate_classes([doc.text for doc in docs])
    ]
    rows = collect_sorted(queries.near_duplicate_classes(spark, small_data_dir))
    assert [row.class_id for row in rows] == expected_class_ids
    assert [row.doc_id for row in rows if row.kept] == sorted(set(expected_class_ids))
