-- Uses: recover_processor
WITH unparsed AS (
    SELECT regexp_extract_all(lower(name), '[\pL\p{Nd}]+') AS words, count(*) OVER () AS titles
    FROM raw_listings JOIN recover_processor USING (row_id)
    WHERE name IS NOT NULL AND rule_no IS NULL
)
SELECT term, count(*) AS estimate, titles
FROM (
    SELECT unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS term,
           titles
    FROM unparsed
)
GROUP BY term, titles
HAVING 100 * estimate >= titles
