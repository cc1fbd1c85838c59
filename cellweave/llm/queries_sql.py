"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_DECONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM numbered JOIN widths ON NOT is_item OR width = least(n_words, 10)
    QUALIFY place + width <= n_words
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item
), summed AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       summed.id IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (id) WHERE NOT is_item
"""

EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

FILL_IN_MIDDLE_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [('0x' || sha256('1:' || doc_id)[8 * k + 1:8 * k + 8])::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || left(body, a) AS head, '<S>' || substr(body, b + 1) AS tail,
           '<M>' || substr(body, a + 1, b - a) AS middle
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
       if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle
                        WHEN 'spm' THEN tail || head || middle ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
