-- Uses: first_seen_cards
SELECT * FROM first_seen_cards
