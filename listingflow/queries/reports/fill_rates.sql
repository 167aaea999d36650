-- Uses: clean_listings
SELECT column_name, filled_rows, total_rows,
       round_even(1000 * filled_rows / nullif(total_rows, 0), 0) / 10 AS filled_pct
FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows,
               count(COLUMNS(['price', 'screen_size', 'rating', 'reviews_count'])),
               count(nullif(COLUMNS(['processor', 'ram', 'storage', 'gpu']), 'Not Specified'))
        FROM clean_listings
    ) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled_rows
)
