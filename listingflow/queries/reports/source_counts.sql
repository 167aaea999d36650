-- Uses: cheapest_offer
SELECT l.source, count(*) AS raw_rows, count(c.row_id) AS clean_rows,
       (row_number() OVER (ORDER BY count(c.row_id) DESC, l.source))::INT AS place
FROM raw_listings l LEFT JOIN cheapest_offer c ON c.row_id = l.row_id
WHERE l.source IS NOT NULL
GROUP BY l.source
