"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, E'\n')) AS line,
        generate_subscripts(string_split(text, E'\n'), 1) AS place
    FROM documents
), bare AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), sites AS (
    SELECT source, count(*) AS n_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, place, line,
        count(DISTINCT doc_id) OVER (PARTITION BY bare.source, content) AS n_with_line,
        content <> '' AND n_with_line >= 3 AND n_with_line / n_pages > 0.02 AS removed
    FROM bare JOIN sites ON bare.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source,
    CASE WHEN documents.text IS NOT NULL
        THEN coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT removed), '') END AS text,
    count(place) AS n_lines, count(place) FILTER (removed) AS n_lines_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, documents.text
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), records AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < last_id AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to
FROM records
"""
