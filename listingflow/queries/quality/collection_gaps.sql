WITH dated AS (
    SELECT source, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_date, row_id
    FROM raw_listings WHERE source IS NOT NULL
), spans AS (
    SELECT DISTINCT source, min(scrape_date) OVER () AS first, max(scrape_date) OVER () AS last
    FROM dated
), calendar AS (
    SELECT source, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS scrape_date
    FROM spans
)
SELECT source, scrape_date, count(row_id) AS listings,
       avg(count(row_id)) OVER week_before AS usual_listings,
       coalesce(listings < usual_listings / 2, false) AS alert
FROM calendar LEFT JOIN dated USING (source, scrape_date)
GROUP BY source, scrape_date
WINDOW week_before AS (
    PARTITION BY source ORDER BY scrape_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
