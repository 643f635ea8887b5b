"""Reference implementations of two queries in DuckDB SQL, used by the tests to verify results."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER alike AS keep_id,
       count(*) OVER alike AS group_size,
       doc_id = max(doc_id) OVER alike AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW alike AS (PARTITION BY coalesce(text, ''))
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place FROM items WHERE len(words) > 0)
),
phrases AS (
    SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM docs, (SELECT DISTINCT size FROM windows) AS sizes
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS covered
        FROM phrases JOIN windows USING (phrase, size)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
