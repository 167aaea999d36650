-- Uses: sightings
WITH counted AS (
    FROM sightings QUALIFY row_id = max(row_id) OVER (PARTITION BY source, listing_url, scraped_at)
), standing AS (
    SELECT *, least(
        lead(scraped_at) OVER (PARTITION BY source, listing_url ORDER BY scraped_at),
        scraped_at + INTERVAL 168 HOURS
    ) AS lapses_at
    FROM counted
    QUALIFY comparable
), stretches AS (
    SELECT contest, moment, lead(moment) OVER (PARTITION BY contest ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT contest, unnest([scraped_at, lapses_at]) AS moment FROM standing)
), leaders AS (
    FROM stretches JOIN standing USING (contest)
    WHERE scraped_at <= moment AND moment < lapses_at
    QUALIFY row_number() OVER (PARTITION BY contest, moment ORDER BY price, source, listing_url) = 1
), breaks AS (
    SELECT *, moment IS DISTINCT FROM lag(next_moment) OVER own AS opens_run
    FROM leaders
    WINDOW own AS (PARTITION BY contest, source, listing_url, price ORDER BY moment)
), runs AS (
    SELECT *, count_if(opens_run) OVER (PARTITION BY contest ORDER BY moment) AS run FROM breaks
)
SELECT brand_key, processor_key, ram_key, storage_key,
       min(moment) AS valid_from, max(next_moment) AS valid_to, source, listing_url, price
FROM runs
GROUP BY brand_key, processor_key, ram_key, storage_key, run, source, listing_url, price
