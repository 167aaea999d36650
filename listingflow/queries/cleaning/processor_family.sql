-- Uses: processor_labels
SELECT row_id, family AS processor, l.processor AS processor_detail
FROM raw_listings l LEFT JOIN processor_labels ON text = l.processor
