-- Uses: ascii_digit_listings
SELECT row_id, if(inches BETWEEN 10 AND 21, inches, NULL) AS screen_size
FROM (
    SELECT row_id, try_cast(regexp_replace(screen_size, '[^0-9.]', '', 'g') AS DOUBLE) AS inches
    FROM ascii_digit_listings
)
