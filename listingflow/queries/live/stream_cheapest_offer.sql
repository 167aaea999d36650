-- Uses: clean_listings
SELECT c.*, offers FROM clean_listings c JOIN cheapest_offer USING (row_id)
