-- Uses: ascii_digit_listings
SELECT row_id,
    coalesce(try_cast(regexp_extract(rating, '^\s*([+-]?[0-9.]+)\s*$', 1) AS DOUBLE), 0) AS rating,
    coalesce(try_cast(trunc(
        try_cast(regexp_extract(regexp_replace(reviews_count, '[,،()\[\]]', '', 'g'),
                                '^\s*([+-]?[0-9.]+)[Kk]?\s*$', 1) AS DECIMAL(32, 8))
        * if(regexp_matches(reviews_count, '[Kk]'), 1000, 1)
    ) AS BIGINT), 0) AS reviews_count
FROM ascii_digit_listings
