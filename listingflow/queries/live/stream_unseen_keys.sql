-- Uses: unseen_listings
SELECT DISTINCT source, card_key FROM unseen_listings WHERE card_key IS NOT NULL
