-- Uses: ascii_digit_listings
SELECT row_id, if(isfinite(amount), amount, NULL) AS price,
       CASE WHEN incomplete THEN 'missing' WHEN isfinite(amount) THEN 'kept' ELSE 'unparsed' END AS status
FROM (
    SELECT row_id, name IS NULL OR price IS NULL AS incomplete,
           try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS amount
    FROM ascii_digit_listings
)
