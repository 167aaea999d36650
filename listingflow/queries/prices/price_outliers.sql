-- Uses: current_offers
WITH centred AS (
    SELECT row_id, processor, gpu, price,
           median(price) OVER peer AS median_price, count(*) OVER peer AS peers
    FROM current_offers
    WHERE processor <> 'Not Specified'
    WINDOW peer AS (PARTITION BY processor, gpu)
)
SELECT *, 0.6745 * (price - median_price)
          / nullif(median(abs(price - median_price)) OVER (PARTITION BY processor, gpu), 0) AS score
FROM centred
QUALIFY peers >= 5 AND abs(score) > 3.5
