-- Uses: parse_price
SELECT source, time_bucket(INTERVAL 1 HOUR, scraped_at) AS hour_start, count(*) AS listings,
       count(*) FILTER (status <> 'kept') AS rejected,
       count(*) FILTER (stored_at > scraped_at + INTERVAL 2 HOURS) AS late,
       min(p.price) FILTER (status = 'kept') AS min_price,
       max(p.price) FILTER (status = 'kept') AS max_price
FROM raw_listings JOIN parse_price p USING (row_id)
WHERE source IS NOT NULL
GROUP BY ALL
