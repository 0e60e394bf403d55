"""Straightforward DuckDB reference SQL that gives the expected results of three corpus queries in tests.

The statements read views named after the tables in a corpus folder, whose keys must be unique. They evaluate
all rules, n-grams and pairs by brute force, so they are only suitable for small samples.
"""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT doc_id, place, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, list_sort(list_distinct(flatten(list(range(place, place + width))))) AS places,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM phrases JOIN windows USING (phrase) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_hit, coalesce(item_ids, []) AS item_ids,
           [p FOR p IN coalesce(places, []) IF NOT list_contains(places, p - 1)] AS starts,
           [p + 1 FOR p IN coalesce(places, []) IF NOT list_contains(places, p + 1)] AS stops
    FROM texts LEFT JOIN hits USING (doc_id)
)
SELECT doc_id, n_words, n_hit, len(item_ids) AS n_items,
       sha256(coalesce(array_to_string(list_sort(item_ids::VARCHAR[]), ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, item_ids,
       [{{'start': starts[i + 1], 'stop': stops[i + 1]}} FOR i IN range(len(starts))] AS spans
FROM judged
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS numbers
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.numbers) = len(b.numbers) THEN list_cosine_similarity(a.numbers, b.numbers) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
