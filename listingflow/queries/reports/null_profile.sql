SELECT column_name, null_rows, round_even(1000 * null_rows / total_rows, 0) / 10 AS null_pct,
       total_rows, total_columns
FROM (
    SELECT column_name, count(*) FILTER (absent) AS null_rows, count(*) AS total_rows,
           (count(*) OVER ())::INT AS total_columns
    FROM (
        UNPIVOT (SELECT COLUMNS(*) IS NULL FROM raw_listings)
        ON COLUMNS(*) INTO NAME column_name VALUE absent
    )
    GROUP BY column_name
)
WHERE null_rows > 0
