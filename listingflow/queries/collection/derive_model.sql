-- Uses: brand_hits
SELECT DISTINCT crawl_id, page_no, card_pos, brand,
    nullif(regexp_replace(regexp_extract(rest,
        '(?is)^(.*?)([,،()\[\]]|\s[-–]\s|\d+\s?GB\s?RAM|\d+\s?[TG]B\s?(SSD|HDD|NVMe)'
        || '|\d+(\.\d+)?\s?[-"'' ]?(inch|")|(Intel\s?Core\s?i|Ryzen\s?)[3579]|Apple\sM\d'
        || '|(RTX|GTX|RX)\s?\d{3,4}|Intel\s?UHD|$)', 1), '^\s+|\s+$', '', 'g'), '') AS model_name
FROM cards LEFT JOIN brand_hits USING (name)
