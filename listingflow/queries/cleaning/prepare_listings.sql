-- Uses: parse_price, default_ratings, backfill_specs, processor_labels, gpu_labels
SELECT row_id, name, brand, coalesce(model_name, 'Not Specified') AS model_name, source,
    a.price, d.rating, d.reviews_count, b.screen_size,
    coalesce(p.family, 'Not Specified') AS processor,
    coalesce(b.processor, 'Not Specified') AS processor_detail,
    coalesce(b.ram, 'Not Specified') AS ram,
    coalesce(b.storage, 'Not Specified') AS storage,
    coalesce(g.family, 'Not Specified') AS gpu,
    coalesce(b.gpu, 'Not Specified') AS gpu_detail,
    url, image
FROM raw_listings
JOIN parse_price a USING (row_id)
JOIN default_ratings d USING (row_id)
JOIN backfill_specs b USING (row_id)
LEFT JOIN processor_labels p ON p.text = b.processor
LEFT JOIN gpu_labels g ON g.text = b.gpu
WHERE status = 'kept'
