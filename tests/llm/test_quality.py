"""Tests for document statistics (against pure Python) and boosted trees (on held-out data)."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglens.llm import quality, queries
from loglens.llm.boosting import BoostingSettings, fit_forest
from loglens.llm.text_statistics import count_statistics
from loglens.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_base_counts,
    make_documents_df,
    collect_sorted,
    generate_text,
)

repetitive_texts = st.lists(st.sampled_from(["a ", "a " * 4, "é#\n", " \r\n"])).map(
    "".join
)


@pytest.fixture(scope="module")
def bumpy():
    """Return synthetic data whose label rises non-monotonically with feature 0 and falls with feature 1."""
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (3000, 3))
    signal = (
        3 * features[:, 0]
        + np.sin(9 * features[:, 0])
        - 2 * features[:, 1]
        + 4 * features[:, 2] ** 2
        - 1
    )
    return features, (signal + rng.normal(0, 0.3, len(features)) > 0).astype(int)


@given(st.lists(st.none() | st.text() | repetitive_texts))
def test_count_statistics_matches_reference(texts):
    counts = count_statistics(pa.array(texts, pa.string()))
    actual = [
        {name: counts[name][n] for name in quality.REPORTED_COUNTS}
        for n in range(len(texts))
    ]
    assert actual == [compute_base_counts(text) for text in texts]


def test_forest_generalizes_and_margins_match_recursive_traversal(bumpy):
    features, labels = bumpy
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.92

    def traverse(row, tree, node=0):
        if 2 * node + 1 >= forest.features.shape[1]:
            return forest.values[tree, node]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + 1 + goes_right)

    expected = [
        sum(traverse(row, tree) for tree in range(len(forest.values)))
        for row in features[:20]
    ]
    assert forest.margins(features[:20]) - forest.prior == pytest.approx(expected)


@pytest.mark.parametrize("constrained", [True, False])
def test_margins_are_monotonic_only_when_constrained(bumpy, constrained):
    features, labels = bumpy
    forest = fit_forest(
        features, labels, [constrained, -constrained, 0], BoostingSettings(n_trees=30)
    )

    def get_margin_deltas(feature_index):
        sweep = np.repeat(features[:40], 100, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(-1.2, 1.2, 100), 40)
        return np.diff(forest.margins(sweep).reshape(40, 100))

    assert (
        get_margin_deltas(0).min() > -1e-12 and get_margin_deltas(1).max() < 1e-12
    ) == constrained


def test_quality_model_classifies_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out_df = quality.score_quality(docs_df, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    scored_rows = held_out_df.where("NOT base_failed").collect()
    assert {row.kept for row in scored_rows} == {True, False}
    assert np.mean([row.kept == row.quality for row in scored_rows]) > 0.97
    out_of_distribution_df = make_documents_df(
        spark,
        [generate_text(0, 300), generate_text(1, 300, 300), generate_text(2, 100_000)],
    )
    assert all(
        row.kept
        for row in quality.score_quality(out_of_distribution_df, model).collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (2, None), (None, 1), (99, 1)]]
)
def test_falls_back_to_base_rules_when_a_label_class_is_missing(spark, labels):
    def make_text_with_repeat(n_filler_words):
        return " ".join([*"abcdefghi", *map(str, range(n_filler_words)), *"abcdefghi"])

    texts = [
        generate_text(0, 20),
        make_text_with_repeat(42),
        generate_text(1, 200_000),
        generate_text(2, 19),
        make_text_with_repeat(41),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    model = quality.fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    rows = collect_sorted(quality.score_quality(docs_df, model))
    assert [row.doc_id for row in rows if row.kept] == [0, 1, 2]
    assert all(row.kept != row.base_failed for row in rows)


def test_quality_query_reports_counts_for_every_document(spark, small_data_dir):
    docs = collect_sorted(read_table(spark, small_data_dir, "documents"))
    for doc, row in zip(
        docs,
        collect_sorted(queries.quality_verdicts(spark, small_data_dir)),
        strict=True,
    ):
        assert row[:6] == (doc.doc_id, *compute_base_counts(doc.text).values())
