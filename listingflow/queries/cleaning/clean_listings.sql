-- Uses: published_offers, cheapest_offer
SELECT * FROM published_offers SEMI JOIN cheapest_offer USING (row_id)
