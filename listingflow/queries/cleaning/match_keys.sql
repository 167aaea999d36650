-- The normalised form of every text that offers are compared on. Unknown values have no row.
-- Uses: prepare_listings
SELECT text, regexp_replace(plain, '\s+', ' ', 'g') AS normal
FROM (
    SELECT DISTINCT text, lower(regexp_replace(text, '^\s+|\s+$', '', 'g')) AS plain
    FROM (
        SELECT unnest([name, brand, model_name, processor, processor_detail, ram, storage, gpu,
                       gpu_detail]) AS text
        FROM prepare_listings
    )
)
WHERE plain NOT IN ('', 'nan', 'not specified', '__unknown__')
