SELECT row_id,
    CASE WHEN COLUMNS(* EXCLUDE (row_id, scraped_at, stored_at)) NOT IN (
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN COLUMNS(* EXCLUDE (row_id, scraped_at, stored_at)) END
FROM raw_listings
