-- Uses: keyed_offers, published_offers
SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date, p.*
FROM published_offers p JOIN keyed_offers k USING (row_id)
QUALIFY row_number() OVER (PARTITION BY scrape_date, contest ORDER BY k.price, row_id) = 1
