-- Uses: keyed_cards, title_specs
SELECT crawl_id, page_no, card_pos, name,
    if(source = 'Amazon', regexp_replace(price_whole, '\.$', '') || '.' || price_fraction, price) AS price,
    CASE source WHEN 'Noon' THEN rating WHEN 'Amazon' THEN string_split(rating, ' ')[1] END AS rating,
    if(source = 'Jumia', NULL, reviews_count) AS reviews_count,
    screen_size, processor, ram, storage, gpu, url, image, source
FROM keyed_cards JOIN title_specs USING (crawl_id, page_no, card_pos)
