WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
),
windows AS MATERIALIZED (
    SELECT
        doc_id, item_id, width,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(
            range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS content
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
),
hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows b USING (content)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
),
totals AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
