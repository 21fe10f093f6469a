WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, item, width,
           unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), hit_words AS (
    SELECT found.doc_id, sought.item, unnest(range(found.start, found.start + found.width)) AS place
    FROM passages found JOIN passages sought USING (passage)
    WHERE found.doc_id IS NOT NULL AND sought.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, count(DISTINCT item) AS items_hit,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items_hit, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
