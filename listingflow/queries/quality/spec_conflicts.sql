-- Uses: validate_screen, repair_ram_storage, recover_sizes, processor_labels, gpu_labels
WITH sizes AS (
    SELECT row_id, s.screen_size, [
        try_cast(translate(regexp_extract(t, '^\s*(\d+(\.\d+)?)', 1), '٠١٢٣٤٥٦٧٨٩', '0123456789') AS DOUBLE)
        FOR t IN [r.ram, s.ram, r.storage, s.storage]
    ] AS n
    FROM repair_ram_storage r JOIN recover_sizes s USING (row_id)
)
SELECT row_id, source, n[1] <> n[2] AS ram_conflict, n[3] <> n[4] AS storage_conflict,
       v.screen_size <> sizes.screen_size AS screen_conflict,
       p1.label <> p2.label AS processor_conflict, g1.label <> g2.label AS gpu_conflict
FROM raw_listings l
JOIN sizes USING (row_id)
JOIN validate_screen v USING (row_id)
JOIN recover_processor p USING (row_id)
JOIN recover_gpu g USING (row_id)
LEFT JOIN processor_labels p1 ON p1.text = l.processor
LEFT JOIN processor_labels p2 ON p2.text = p.processor
LEFT JOIN gpu_labels g1 ON g1.text = l.gpu
LEFT JOIN gpu_labels g2 ON g2.text = g.gpu
WHERE ram_conflict OR storage_conflict OR screen_conflict OR processor_conflict OR gpu_conflict
