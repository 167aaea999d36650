-- Uses: keyed_cards
WITH stored AS (
    SELECT source, card_key, min(first_seen_at) AS since, max(last_seen_at) AS until
    FROM seen_keys WHERE card_key <> '' GROUP BY ALL
), crawled AS (
    SELECT source, card_key, min(fetched_at) AS since, max(fetched_at) AS until
    FROM keyed_cards WHERE card_key IS NOT NULL GROUP BY ALL
)
SELECT source, card_key,
       least(s.since, c.since) AS first_seen_at, greatest(s.until, c.until) AS last_seen_at,
       CASE WHEN s.since IS NULL THEN 'inserted' WHEN c.since IS NULL THEN 'untouched' ELSE 'matched' END
           AS outcome
FROM stored s FULL JOIN crawled c USING (source, card_key)
