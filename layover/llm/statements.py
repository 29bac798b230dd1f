"""Reference implementations of selected queries in plain DuckDB SQL.

The statements favour clarity over scalability and share no code with the operators, so tests can
cross-check the two. They read from views named after the input tables.
"""

# The class-independent columns of ``class_model_scores``.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY ALL),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[i : i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
),
phrases AS (
    SELECT id AS doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""

REPEATED_SUBSTRINGS = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
places AS (
    SELECT doc_id, unnest(generate_series(1, n_bytes)) AS place,
           unnest([bytes[i : i + 49] FOR i IN generate_series(1, n_bytes)]) AS string
    FROM texts
),
starts AS (
    SELECT *, octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS again
    FROM places
),
covered AS (
    SELECT *, bool_or(again) OVER (in_text ROWS 49 PRECEDING) AS removed,
           bool_or(again) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_removed
    FROM starts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND after_removed IS NOT true) AS n_spans,
       sha256(unhex(coalesce(
           string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT removed), ''
       ))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""
