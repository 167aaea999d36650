-- Uses: parse_price, backfill_specs
UNPIVOT (
    SELECT count(v.screen_size) AS valid_screens,
           count(*) FILTER (action = 'swap') AS swaps,
           count(*) FILTER (action LIKE 'clear%') AS clears,
           count(b.ram) - count(r.ram) AS recovered_ram,
           count(b.storage) - count(r.storage) AS recovered_storage,
           count(b.screen_size) - count(v.screen_size) AS recovered_screen_size,
           count(b.processor) - count(l.processor) AS recovered_processor,
           count(b.gpu) - count(l.gpu) AS recovered_gpu
    FROM raw_listings l
    JOIN parse_price USING (row_id)
    JOIN validate_screen v USING (row_id)
    JOIN repair_ram_storage r USING (row_id)
    JOIN backfill_specs b USING (row_id)
    WHERE status = 'kept'
) ON COLUMNS(*) INTO NAME metric VALUE listings
