-- Uses: current_offers
SELECT processor,
       (row_number() OVER (PARTITION BY processor ORDER BY score DESC, price, row_id))::INT AS place,
       row_id, source, rating, reviews_count, price, score
FROM (
    SELECT *, (rating * reviews_count + 20 * avg(rating) OVER ()) / (reviews_count + 20) AS score
    FROM current_offers
    WHERE rating > 0 AND rating <= 5 AND reviews_count > 0 AND processor <> 'Not Specified'
)
QUALIFY place <= 10
