-- One sighting for each listing and instant, with the price of the one before.
-- Uses: sightings
SELECT row_id, source, listing_url, scraped_at, price,
       lag(price) OVER (PARTITION BY source, listing_url ORDER BY scraped_at) AS previous_price
FROM (
    FROM sightings QUALIFY row_id = max(row_id) OVER (PARTITION BY source, listing_url, scraped_at)
)
