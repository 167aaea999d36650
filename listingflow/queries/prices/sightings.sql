-- The offers that have a positive price, a shop and a link, with their listing and week.
-- Uses: keyed_offers
SELECT *, regexp_extract(url, '^[^?#]*') AS listing_url,
       date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week_start
FROM keyed_offers
WHERE price > 0 AND source IS NOT NULL AND listing_url <> ''
