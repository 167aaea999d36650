-- Uses: sightings
SELECT listing_url, p.*, scraped_at,
       min(scraped_at) OVER listing AS first_seen_at, count(*) OVER listing AS sightings
FROM prepare_listings p JOIN sightings USING (row_id)
WINDOW listing AS (PARTITION BY p.source, listing_url)
QUALIFY row_number() OVER (listing ORDER BY scraped_at DESC, row_id DESC) = 1
