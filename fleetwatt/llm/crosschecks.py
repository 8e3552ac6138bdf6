"""Brute-force DuckDB reference queries that the tests use to cross-check query results."""

URL_VERDICTS_SQL = r"""
WITH urls AS (
    SELECT row_number() OVER () AS n, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), by_site AS (
    SELECT n, site || prefix AS rule, verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
), wildcards AS (
    SELECT n, 'host word ' || word AS pattern
    FROM urls, unnest(
        ['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'adult', 'porn', 'xxx', 'spam', 'ads']) AS w(word)
    WHERE contains('.' || replace(host, '-', '.'), '.' || word || '.')
    UNION ALL
    SELECT n, '* ' || shape
    FROM urls, unnest(
        ['*/wp-admin/*', '*/wp-login.php', '*/login', '*/cart', '*/checkout', '*.exe', '*.apk', '*.zip']) AS s(shape)
    WHERE path LIKE replace(shape, '*', '%')
), by_wildcard AS (
    SELECT n, first(pattern ORDER BY length(pattern) DESC, pattern) AS pattern
    FROM wildcards ANTI JOIN by_site USING (n) GROUP BY n
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (n) LEFT JOIN by_wildcard USING (n)
"""

WARC_INDEX_SQL = r"""
WITH ranked AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        row_number() OVER copies AS place, first_value(page_id) OVER copies AS original
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + 5 * (i // 4), 5))::INTEGER >> (15 - 5 * (i % 4))) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(place = 1, 'response', 'revisit') AS record_type, if(place = 1, NULL, original) AS refers_to
FROM ranked
"""

SIMILARITY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 85 * (a.n_shingles + b.n_shingles - overlap)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""
