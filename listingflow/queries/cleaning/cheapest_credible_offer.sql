-- Uses: keyed_offers
WITH judged AS (
    SELECT *,
           quantile_disc(price, 0.5) FILTER (price > 0) OVER (PARTITION BY contest) AS median_price,
           row_number() OVER (PARTITION BY contest ORDER BY price, row_id) - 1 AS passed_over
    FROM keyed_offers WHERE comparable
)
SELECT brand_key, processor_key, ram_key, storage_key, price, row_id, source, url,
       median_price, passed_over
FROM judged
WHERE price * 2 >= median_price
QUALIFY passed_over = min(passed_over) OVER (PARTITION BY contest)
