-- Uses: brand_hits
SELECT DISTINCT crawl_id, page_no, card_pos, spelling, brand
FROM cards LEFT JOIN brand_hits USING (name)
