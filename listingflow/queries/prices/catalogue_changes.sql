-- Uses: keyed_offers
WITH weekly AS (
    SELECT *, date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS seen_in
    FROM keyed_offers WHERE comparable
), paired AS (
    SELECT week_start, brand_key, processor_key, ram_key, storage_key,
           min(price) FILTER (seen_in < week_start) AS old_price,
           min(price) FILTER (seen_in = week_start) AS new_price
    FROM (SELECT *, unnest([seen_in, seen_in + 7]) AS week_start FROM weekly)
    WHERE week_start > (SELECT min(seen_in) FROM weekly)
      AND week_start <= (SELECT max(seen_in) FROM weekly)
    GROUP BY ALL
)
SELECT week_start, brand_key, processor_key, ram_key, storage_key,
       CASE WHEN new_price < old_price THEN 'cheaper' WHEN new_price > old_price THEN 'dearer'
            WHEN old_price IS NULL THEN 'added' ELSE 'removed'
       END AS change_type,
       old_price, new_price
FROM paired
WHERE old_price IS DISTINCT FROM new_price
