"""Tests for the corpus pipeline on synthetic data with one targeted case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm.queries import packed_documents
from loglens.llm.tables import stored
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
)

BANNER = "Subscribe to our letter."
SHARED_PASSAGE = generate_text("passage", 70, line_words=70)
CLEAN_TEXTS = [generate_text(n, 150) for n in range(30)]
LOW_QUALITY_TEXTS = [
    generate_text(f"junk{n}", 150).replace(" ", "### ") for n in range(12)
]
TEXTS = [
    *CLEAN_TEXTS,
    *LOW_QUALITY_TEXTS,
    *(f"{BANNER}\n{generate_text(f'page{n}', 60)}" for n in range(4)),
    CLEAN_TEXTS[0],
    replace_random_words(CLEAN_TEXTS[1], 0, 1),
    *(f"{generate_text(f'quote{n}', 40)}\n{n}{SHARED_PASSAGE}{n}" for n in range(2)),
    None,
    "",
    "too short",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, TEXTS).write.parquet(str(path / "documents.parquet"))
    labels = [(n, int(n < len(CLEAN_TEXTS))) for n in range(5, 39)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_handles_its_target_case_and_preserves_schema(spark, folder):
    null_id_df = spark.createDataFrame(
        [(None, generate_text("odd", 40), None, None, None)] * 2, DOCUMENT_SCHEMA
    )
    extra_columns = dict.fromkeys(
        ["kept", "row", "n_lines_removed", "n_removed", "key"], F.lit("mine")
    )
    docs_df = (
        make_documents_df(spark, TEXTS).union(null_id_df).withColumns(extra_columns)
    )
    expected_dtypes = docs_df.dtypes
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and all(
            row[5:] == ("mine",) * 5 for row in rows
        )
        texts_by_stage.append({row.doc_id: row.text for row in rows})

    filtered, without_boilerplate, deduplicated, without_repeats = texts_by_stage
    assert (
        set(filtered) == set(without_boilerplate) == {*range(30), *range(42, 50), None}
    )
    assert without_boilerplate == {
        n: text.removeprefix(f"{BANNER}\n") for n, text in filtered.items()
    }
    assert deduplicated == {
        n: text for n, text in without_boilerplate.items() if n not in (46, 47)
    }
    assert without_repeats == {
        n: text.replace(SHARED_PASSAGE, "") for n, text in deduplicated.items()
    }
    assert len(rows) == len(without_repeats) and all(
        row.n_chars == len(row.text) for row in rows
    )

    expected_df = packed_documents(docs_df.where("doc_id IS NOT NULL"))
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        expected_df.collect()
    )


def test_drops_emptied_documents_but_keeps_null_and_empty_inputs(spark, folder):
    docs_df = make_documents_df(
        spark, [None, "", CLEAN_TEXTS[0], *[SHARED_PASSAGE] * 3]
    )
    for stage in (
        corpus_pipeline.remove_boilerplate,
        corpus_pipeline.remove_repeated_passages,
    ):
        assert sorted(stage(spark, docs_df, folder).collect()) == docs_df.take(3)


def test_removes_shared_passage_of_51_short_words_but_keeps_shared_sentence(
    spark, folder
):
    passage = " ".join(f"w{n:02}" for n in range(51))
    sentence = generate_text("saying", 12)
    texts = [f"{n}{passage}{n} {sentence}{n}" for n in range(2)]
    result_df = corpus_pipeline.remove_repeated_passages(
        spark, make_documents_df(spark, texts), folder
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        t.replace(passage, "") for t in texts
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), folder
        ).collect()
        == []
    )
