-- Uses: keyed_offers
SELECT row_id, source, price, brand_key, processor_key, ram_key, storage_key,
       count(*) OVER (PARTITION BY contest) AS offers
FROM keyed_offers
QUALIFY row_number() OVER (PARTITION BY contest ORDER BY price, row_id) = 1
