"""Test boilerplate removal on synthetic sites, and against reference SQL on the sample documents."""

from pyspark.sql import functions as F

from loglens.llm import line_dedup, queries, queries_sql
from tests.llm.corpus import make_documents_df, collect_sorted
from tests.support import assert_matches_sql, get_physical_plan


def run_drop_boilerplate(spark, pages, **options):
    sources, texts = zip(*pages)
    return collect_sorted(
        line_dedup.drop_boilerplate(make_documents_df(spark, texts, sources), **options)
    )


def test_removes_line_only_from_sites_where_it_exceeds_max_share(spark):
    def make_site_pages(source, n_pages, n_with_menu):
        return [
            (source, "menu\n" * (n < n_with_menu) + f"page {n}") for n in range(n_pages)
        ]

    pages = [
        *make_site_pages("over", 10, 6),
        *make_site_pages("at", 10, 5),
        *make_site_pages("tiny", 2, 2),
        *make_site_pages(None, 4, 3),
    ]
    rows = run_drop_boilerplate(spark, pages, max_share=0.5)
    assert {row.source for row in rows if "menu" in row.text} == {"at", "tiny"}
    assert sum(row.n_lines_removed for row in rows) == 9
    assert all("page" in row.text for row in rows)


def test_handles_padding_blank_lines_in_page_duplicates_and_null_text(spark):
    texts = [
        "menu\r\n\na\n menu",
        "menu\n\nb\n",
        "menu",
        "echo\n\necho\necho",
        "",
        None,
    ]
    rows = run_drop_boilerplate(spark, [("site", text) for text in texts])
    assert [(row.text, row.n_lines, row.n_lines_removed) for row in rows] == [
        ("\na", 4, 2),
        ("\nb\n", 4, 1),
        ("", 1, 1),
        ("echo\n\necho\necho", 4, 0),
        ("", 1, 0),
        (None, 0, 0),
    ]


def test_handles_page_with_many_lines(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    rows = run_drop_boilerplate(
        spark,
        [("site", "menu"), ("site", "menu"), ("site", "\nmenu\n".join(unique_lines))],
    )
    assert rows[2].text == "\n".join(unique_lines)


def test_extracts_host_from_url(spark):
    urls = [
        "https://u:p@WWW.Example.org:80/a@b",
        "//[::1]/",
        "http://example.org?q",
        "page",
        None,
    ]
    hosts = (
        make_documents_df(spark, urls)
        .select(line_dedup.extract_host(F.col("text")))
        .collect()
    )
    assert [host for (host,) in hosts] == [
        "www.example.org",
        "[::1]",
        "example.org",
        None,
        None,
    ]


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, data_dir):
    result_df = queries.boilerplate_removal(spark, data_dir)
    assert "Python" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, queries_sql.BOILERPLATE_REMOVAL_SQL, data_dir)
