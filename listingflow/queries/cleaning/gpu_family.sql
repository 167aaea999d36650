-- Uses: gpu_labels
SELECT row_id, family AS gpu, l.gpu AS gpu_detail
FROM raw_listings l LEFT JOIN gpu_labels ON text = l.gpu
