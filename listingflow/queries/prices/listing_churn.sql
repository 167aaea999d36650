-- Uses: sightings
WITH listings AS (
    SELECT source, list(DISTINCT week_start) AS weeks FROM sightings GROUP BY source, listing_url
), states AS (
    SELECT source, week_start, list_contains(weeks, week_start) AS active,
           list_contains(weeks, week_start - 7) AS was_active, list_min(weeks) = week_start AS debut
    FROM listings, (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE
            AS week_start
        FROM sightings
    )
)
SELECT source, week_start, count(*) FILTER (active) AS active_listings,
       count(*) FILTER (debut) AS new_listings,
       count(*) FILTER (active AND NOT was_active AND NOT debut) AS returned_listings,
       count(*) FILTER (was_active AND NOT active) AS gone_listings
FROM states
GROUP BY ALL
