WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION
    SELECT NULL, item_id, text FROM benchmark
),
occurrences AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS MATERIALIZED (
    SELECT doc_id, item_id, term, count(*) AS tf FROM occurrences GROUP BY ALL
),
lengths AS MATERIALIZED (
    SELECT doc_id, 10 + (90 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS relative_length
    FROM counts
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id
),
weights AS (
    SELECT
        term,
        floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts
    WHERE doc_id IS NOT NULL
    GROUP BY term
),
scores AS (
    SELECT
        asked.item_id,
        held.doc_id,
        sum(w * ((1000000000 * held.tf) // (1000 * held.tf + 8 * relative_length)))::BIGINT AS score
    FROM counts held
    JOIN lengths USING (doc_id)
    JOIN weights USING (term)
    JOIN counts asked ON asked.term = held.term AND asked.doc_id IS NULL
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
