-- Uses: ascii_digit_listings
WITH found AS (
    SELECT row_id,
        try_cast(regexp_extract(regexp_extract(
            a.name, '(?i)(RAM\s*)?\d+\s*GB?\s*(RAM|DDR|LPDDR)|RAM\s*\d+\s*G'), '\d+') AS DOUBLE) AS gb,
        regexp_extract(l.name, '(?i)(\d+)\s*([TG]B)\s*((?:[A-Z0-9.]+\s*)?(?:SSD|HDD|NVMe))',
                       ['size', 'unit', 'kind']) AS disk,
        try_cast(regexp_extract(
            a.name, '(?i)(\d{1,2}(?:\.\d)?)\s*(?:[-–]?\s*inch|["“”])', 1) AS DOUBLE) AS inches
    FROM raw_listings l JOIN ascii_digit_listings a USING (row_id)
)
SELECT row_id,
    CASE WHEN gb BETWEEN 1 AND 128 THEN gb::INT || 'GB' END AS ram,
    nullif(disk.size, '') || upper(disk.unit) || if(disk.kind ILIKE '%hdd%', ' HDD', ' SSD') AS storage,
    CASE WHEN inches BETWEEN 10 AND 21 THEN inches END AS screen_size
FROM found
