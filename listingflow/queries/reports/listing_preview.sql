WITH placed AS (
    SELECT 'site' AS preview, *, row_number() OVER (PARTITION BY source ORDER BY row_id) AS place
    FROM raw_listings WHERE source IS NOT NULL QUALIFY place <= 5
    UNION ALL
    SELECT 'merged', *, row_number() OVER (ORDER BY row_id) AS place
    FROM raw_listings QUALIFY place <= 10
)
SELECT preview, row_id, place::INT AS place, source,
       coalesce(nullif(left(name, 65), '') || if(length(name) > 65, '...', ''), 'Unknown') AS short_title,
       price
FROM placed
