-- Uses: sightings
WITH weekly AS (
    SELECT source, listing_url, week_start, last(price ORDER BY scraped_at, row_id) AS price
    FROM sightings GROUP BY ALL
), factors AS (
    SELECT a.source, a.week_start, count(b.price) AS matched_listings,
           coalesce(geomean(a.price / b.price), 1) AS weekly_factor
    FROM weekly a LEFT JOIN weekly b
      ON b.source = a.source AND b.listing_url = a.listing_url AND b.week_start = a.week_start - 7
     AND a.price / b.price BETWEEN 0.5 AND 2
    GROUP BY a.source, a.week_start
)
SELECT *, 100 * product(weekly_factor) OVER (PARTITION BY source ORDER BY week_start) AS index_value
FROM factors
