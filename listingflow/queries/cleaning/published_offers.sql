-- Every prepared offer with its price rounded and its brand in title case.
-- Uses: prepare_listings
SELECT * REPLACE (
    array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(regexp_replace(brand, '^\s+|\s+$', '', 'g'),
                                      '[\p{Lu}\p{Ll}]+|[^\p{Lu}\p{Ll}]+')
    ], '') AS brand,
    if(price * 100 - floor(price * 100) = 0.5, 2 * round(price * 100 / 2), round(price * 100)) / 100
        AS price
)
FROM prepare_listings
