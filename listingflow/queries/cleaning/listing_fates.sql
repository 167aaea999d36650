-- Uses: keyed_offers
SELECT row_id,
    CASE WHEN status <> 'kept' THEN status
         WHEN NOT comparable THEN 'unknown_key'
         WHEN kept_row_id = row_id THEN 'cheapest'
         ELSE 'duplicate'
    END AS fate,
    kept_row_id, kept_price
FROM parse_price LEFT JOIN (
    SELECT row_id, comparable, first(row_id) OVER w AS kept_row_id, first(price) OVER w AS kept_price
    FROM keyed_offers
    WINDOW w AS (PARTITION BY contest ORDER BY price, row_id)
) USING (row_id)
