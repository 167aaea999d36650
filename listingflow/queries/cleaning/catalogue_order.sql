-- Uses: clean_listings
SELECT row_id,
       row_number() OVER (ORDER BY NOT comparable, if(comparable, k.price, 0), row_id) AS line_no,
       comparable, c.name, c.source, c.price
FROM clean_listings c JOIN keyed_offers k USING (row_id)
