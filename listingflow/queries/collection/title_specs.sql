SELECT DISTINCT crawl_id, page_no, card_pos,
    nullif(regexp_extract(name, '(?i)(\d+)\s?GB\s?RAM', 1), '') || 'GB' AS ram,
    nullif(regexp_extract(name, '(?i)\d+\s?[TG]B\s?(SSD|HDD|NVMe)'), '') AS storage,
    nullif(regexp_extract(name, '(?i)(\d+(\.\d+)?)\s?[-"'' ]?(inch|")', 1), '') || '"' AS screen_size,
    nullif(regexp_replace(
        regexp_extract(name, '(?i)(Intel\s?Core\s?i|Ryzen\s?)[3579](-|\s|\w)*|Apple\sM\d'), '\s+$', ''
    ), '') AS processor,
    nullif(regexp_extract(name, '(?i)(RTX|GTX|RX)\s?\d{3,4}|Intel\s?UHD'), '') AS gpu
FROM cards
