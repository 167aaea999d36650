-- Uses: sightings
WITH counted AS (
    SELECT *, (scraped_at AT TIME ZONE 'UTC')::DATE AS seen_on,
           (name, brand, model_name, screen_size, processor, ram, storage, gpu) AS description
    FROM sightings
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source, listing_url, scraped_at)
),
changes AS (
    SELECT source, listing_url, scraped_at AS valid_from
    FROM counted
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY source, listing_url ORDER BY scraped_at)
),
versions AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY source, listing_url ORDER BY valid_from) AS valid_to
    FROM changes
),
days AS (
    SELECT counted.*, age::INTEGER AS age_days, seen_on + age::INTEGER AS offer_date
    FROM counted, range(7) AS ages(age)
    WHERE seen_on + age::INTEGER <= (SELECT max(seen_on) FROM counted)
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY source, listing_url, offer_date)
)
SELECT source, listing_url, offer_date, row_id, price, rating, reviews_count, age_days,
       valid_from, valid_to, name, brand, model_name, screen_size, processor, ram, storage, gpu
FROM days JOIN versions USING (source, listing_url)
WHERE scraped_at >= valid_from AND coalesce(scraped_at < valid_to, true)
