"""Brute-force DuckDB reference queries for the expected output of the corpus jobs."""


def _lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(pattern: str) -> str:
    return f"coalesce(regexp_extract_all({_lower_ascii('text')}, '{pattern}'), [])"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLANK_SEPARATED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_HOST = _lower_ascii("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")

MATCHING_URL_RULES_SQL = f"""
WITH urls AS (
    SELECT page_id, {_HOST} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0),
places AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS place,
           unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
          FROM places JOIN windows USING (passage))
    GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_BLANK_SEPARATED_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sizes a JOIN sizes b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sizes) USING (doc_id) GROUP BY ALL"""

ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""
