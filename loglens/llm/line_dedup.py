"""Removal of boilerplate: the lines that a site repeats on too large a share of its pages.

Everything is a built-in expression. Lines are counted as hashes, with partial sums before the
shuffle, and texts are shuffled once, by content, so a large site never gathers in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import (
    content_key,
    stored,
    as_text,
    unique_column_name,
    with_lookup,
)
from loglens.schema import column

MAX_PAGE_SHARE = 0.02
MIN_PAGES = 3

_PADDING = " \t\r\f\v"


def extract_host(url: Column) -> Column:
    """The lower-case host name in a URL, or null if it has none."""
    authority = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.lower(F.regexp_extract(url, authority, 1)), F.lit(""))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hashes(text: Column) -> Column:
    """A hash for each line without its padding, and null for a blank line."""
    trimmed = F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _null_safe_site_key(host_column: str) -> Column:
    """The host inside a record, which makes null a key that joins like any other."""
    return F.struct(column(host_column).cast("string").alias("host")).alias("site")


def find_boilerplate_lines(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The `site`, `line_hash`, `n_pages` and `share` of each line that is boilerplate on a site."""
    totals = pages.groupBy(_null_safe_site_key(host_column)).agg(
        F.count("*").alias("site_pages")
    )
    distinct_lines = F.array_compact(
        F.array_distinct(_line_hashes(as_text(text_column)))
    )
    counts = (
        pages.select(
            _null_safe_site_key(host_column),
            F.explode(distinct_lines).alias("line_hash"),
        )
        .groupBy("site", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= min_pages)
    )
    return (
        counts.join(stored(totals), "site")
        .withColumn("share", F.col("n_pages") / F.col("site_pages"))
        .drop("site_pages")
        .where(F.col("share") > max_share)
    )


def drop_boilerplate(
    pages: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop the lines found on more than `max_share` of a host's pages, and on `min_pages` or more.

    The second condition protects small sites, where any line is a large share. Lines end at `\\n`
    and are compared without padding; blank ones stay. A line counts once per page.

    Every row comes back with its text rewritten, and with `n_lines` and `n_lines_removed`, which
    replace input columns of those names. Each row counts as a page, even a repeated one or one
    without text. A null text stays null and has no lines. Rows without a host form one site.
    """
    boilerplate = stored(
        find_boilerplate_lines(pages, host_column, text_column, max_share, min_pages)
    )
    text = as_text(text_column)
    key = content_key(column(host_column), text)
    hashed = pages.select(
        key.alias("key"),
        _null_safe_site_key(host_column),
        _line_hashes(text).alias("hashes"),
    )
    removals = (
        hashed.select(
            "key", "site", F.posexplode_outer("hashes").alias("place", "line_hash")
        )
        .join(boilerplate, ["site", "line_hash"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set("place").alias("value"))
    )
    marked, removed = with_lookup(pages, key, stored(removals))

    lines = unique_column_name(marked, "lines")
    original = column(text_column).cast("string")
    places = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed)
    remaining = F.array_join(
        F.transform(places, lambda place: F.get(lines, place)), "\n"
    )
    results = {
        text_column: F.coalesce(remaining, original),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_lines_removed": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    }
    return (
        marked.withColumn(lines, _split_lines(original))
        .withColumns(results)
        .drop(lines, removed)
    )
