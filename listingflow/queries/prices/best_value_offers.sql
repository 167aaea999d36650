-- Uses: offer_features
SELECT row_id, source, processor, ram_gb, storage_gb, price
FROM offer_features a
WHERE processor <> 'Not Specified' AND ram_gb IS NOT NULL AND storage_gb IS NOT NULL
  AND NOT EXISTS (
      FROM offer_features b
      WHERE b.processor = a.processor
        AND b.price <= a.price AND b.ram_gb >= a.ram_gb AND b.storage_gb >= a.storage_gb
        AND (b.price < a.price OR b.ram_gb > a.ram_gb OR b.storage_gb > a.storage_gb)
  )
