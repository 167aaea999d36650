-- Uses: ascii_digit_listings
WITH judged AS (
    SELECT row_id,
        try_cast(regexp_extract(ram, '^\s*([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS r,
        try_cast(regexp_extract(storage, '^\s*([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS s,
        regexp_matches(storage, '(?i)SSD|HDD') AS labelled,
        CASE WHEN r >= 128 THEN if(storage IS NULL OR (s <= 64 AND NOT labelled), 'swap', 'clear_ram')
             WHEN labelled AND s <= 64 AND abs(s - r) < 1 THEN 'clear_storage'
             ELSE 'none'
        END AS action
    FROM ascii_digit_listings
)
SELECT row_id, action,
    CASE action
        WHEN 'swap' THEN regexp_replace(l.storage, '^\s+|\s+$', '', 'g')
        WHEN 'clear_ram' THEN NULL
        ELSE l.ram
    END AS ram,
    CASE WHEN action = 'swap' AND regexp_matches(l.ram, '(?i)SSD|HDD|NVMe')
             THEN replace(upper(trim(regexp_replace(l.ram, '\s+', ' ', 'g'))), 'NVME', 'SSD')
         WHEN action = 'swap' THEN regexp_replace(l.ram, '^\s+|\s+$', '', 'g')
         WHEN action <> 'clear_storage' THEN l.storage
    END AS storage
FROM raw_listings l JOIN judged USING (row_id)
