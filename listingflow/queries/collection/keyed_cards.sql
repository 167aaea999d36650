-- Each distinct card of the three shops, with the key of its product.
SELECT DISTINCT *,
       nullif(CASE source
                  WHEN 'Noon' THEN name
                  WHEN 'Amazon' THEN listing_id
                  ELSE coalesce(nullif(url, ''), name)
              END, '') AS card_key
FROM cards
WHERE source IN ('Noon', 'Amazon', 'Jumia')
