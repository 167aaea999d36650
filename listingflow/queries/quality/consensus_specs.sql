-- Uses: sightings, match_keys
WITH ballots AS (
    SELECT source, listing_url, scraped_at,
           unnest(['brand', 'processor', 'ram', 'storage', 'gpu']) AS spec,
           unnest([brand, processor, ram, storage, gpu]) AS text
    FROM sightings
), counted AS (
    SELECT source, listing_url, spec, normal AS value, count(*) AS votes, max(scraped_at) AS seen
    FROM ballots JOIN match_keys USING (text) GROUP BY ALL
)
SELECT source, listing_url, spec, value, votes, votes / sum(votes) OVER poll AS agreement
FROM counted
WINDOW poll AS (PARTITION BY source, listing_url, spec)
QUALIFY row_number() OVER (poll ORDER BY votes DESC, seen DESC, value DESC) = 1
