"""DuckDB reference SQL giving exact results for some corpus queries without indexes or sketches."""

from cardhouse.llm.queries import SITE_RULES, SPAM_WORDS

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), sites AS (
    SELECT *, split_part(rule, '/', 1) AS site, substr(rule, strpos(rule, '/')) AS prefix
    FROM (VALUES {", ".join(map(str, SITE_RULES.items()))}) AS listed(rule, verdict)
), judged AS (
    SELECT *,
        (SELECT arg_max(rule, length(rule)) FROM sites
         WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS rule,
        (SELECT arg_max(word, (length(word), word)) FROM unnest({list(SPAM_WORDS)}) AS spam(word)
         WHERE list_contains(regexp_extract_all(host || path, '[A-Za-z0-9]+'), word)) AS word
    FROM urls
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    coalesce('||' || rule, '^' || word || '^') AS pattern
FROM judged LEFT JOIN sites USING (rule)
"""

BENCHMARK_LEAKS = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), shingles AS (
    SELECT is_item, id, unnest(list_distinct(
        [array_to_string(words[place:place + 4], ' ') FOR place IN range(1, len(words) - 3)]
    )) AS shingle
    FROM worded
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, size
HAVING 5 * count(*) >= 4 * size
"""
