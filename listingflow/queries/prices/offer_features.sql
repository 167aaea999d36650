-- Uses: current_offers
SELECT row_id, source, normal AS brand_key, processor, gpu,
       gpu LIKE 'NVIDIA%' OR gpu LIKE 'AMD Radeon RX%' AS dedicated_gpu,
       nullif(sizes[1], 0) AS ram_gb, nullif(sizes[2], 0) AS storage_gb,
       CASE WHEN storage ILIKE '%ssd%' OR storage ILIKE '%nvme%' THEN 'SSD'
            WHEN storage ILIKE '%hdd%' THEN 'HDD'
       END AS disk_type,
       screen_size, price
FROM (
    SELECT *, [
        try_cast(translate(regexp_extract(t, '(?i)^\s*(\d+(\.\d+)?)\s*[GT]B', 1),
                           '٠١٢٣٤٥٦٧٨٩', '0123456789') AS DOUBLE)
            * if(regexp_extract(upper(t), '[GT]B') = 'TB', 1000, 1)
        FOR t IN [ram, storage]
    ] AS sizes
    FROM current_offers
) LEFT JOIN match_keys ON text = brand
