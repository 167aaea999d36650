-- Uses: stream_price_drops, price_history
SELECT fall.*, min(earlier.price) AS recent_low, fall.price < min(earlier.price) AS genuine
FROM stream_price_drops fall
JOIN price_history earlier
    ON (earlier.source, earlier.listing_url) = (fall.source, fall.listing_url)
    AND earlier.valid_from < fall.scraped_at
    AND earlier.valid_to > fall.scraped_at - INTERVAL 720 HOURS
GROUP BY fall.row_id, fall.source, fall.listing_url, fall.scraped_at, fall.price,
         fall.previous_price, fall.drop_share
