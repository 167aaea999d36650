-- Uses: price_steps
SELECT source, listing_url, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY source, listing_url ORDER BY run) AS valid_to,
       price, lag(price) OVER (PARTITION BY source, listing_url ORDER BY run) AS previous_price,
       count(*) AS sightings
FROM (
    SELECT *, sum((price IS DISTINCT FROM previous_price)::INT)
                  OVER (PARTITION BY source, listing_url ORDER BY scraped_at) AS run
    FROM price_steps
)
GROUP BY source, listing_url, run, price
