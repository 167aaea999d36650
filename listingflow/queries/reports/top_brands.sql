-- Uses: clean_listings
SELECT (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS place, brand, count(*) AS listings
FROM clean_listings JOIN cheapest_offer USING (row_id)
WHERE brand_key IS NOT NULL
GROUP BY brand
QUALIFY place <= 6
