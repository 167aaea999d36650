-- Uses: validate_screen, repair_ram_storage, recover_sizes, recover_processor, recover_gpu
SELECT row_id,
    coalesce(v.screen_size, s.screen_size) AS screen_size,
    coalesce(l.processor, p.processor) AS processor,
    coalesce(r.ram, s.ram) AS ram,
    coalesce(r.storage, s.storage) AS storage,
    coalesce(l.gpu, g.gpu) AS gpu,
    (v.screen_size IS NULL AND s.screen_size IS NOT NULL)::INT
        + (l.processor IS NULL AND p.processor IS NOT NULL)::INT
        + (r.ram IS NULL AND s.ram IS NOT NULL)::INT
        + (r.storage IS NULL AND s.storage IS NOT NULL)::INT
        + (l.gpu IS NULL AND g.gpu IS NOT NULL)::INT AS recovered
FROM raw_listings l
JOIN validate_screen v USING (row_id)
JOIN repair_ram_storage r USING (row_id)
JOIN recover_sizes s USING (row_id)
JOIN recover_processor p USING (row_id)
JOIN recover_gpu g USING (row_id)
