-- Uses: clean_listings
SELECT count(*) AS listings, min(price) AS min_price, median(price) AS median_price,
       max(price) AS max_price
FROM clean_listings
