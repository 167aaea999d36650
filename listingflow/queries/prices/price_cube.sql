-- Uses: offer_features
SELECT grouping(s, b, p, g)::INT AS rolled_up,
       coalesce(s, 'ALL') AS source, coalesce(b, 'ALL') AS brand_key,
       coalesce(p, 'ALL') AS processor, coalesce(g, 'ALL') AS gpu,
       count(*) AS offers, min(price) AS min_price, median(price) AS median_price,
       avg(price) AS mean_price, max(price) AS max_price
FROM (
    SELECT source AS s, coalesce(brand_key, 'Not Specified') AS b, processor AS p, gpu AS g, price
    FROM offer_features
)
GROUP BY CUBE (s, b, p, g)
HAVING count(*) > 0
