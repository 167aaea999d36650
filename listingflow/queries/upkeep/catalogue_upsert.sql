-- Uses: clean_listings
WITH standing AS (
    SELECT contest, min((price, row_id)) OVER (
        PARTITION BY contest ORDER BY date_trunc('week', stored_at AT TIME ZONE 'UTC')
    ) AS holder
    FROM keyed_offers
), revised AS (
    SELECT contest, count(DISTINCT holder)::INT AS revisions FROM standing GROUP BY contest
)
SELECT c.*, date_trunc('week', stored_at AT TIME ZONE 'UTC')::DATE AS load_week, revisions
FROM clean_listings c JOIN keyed_offers USING (row_id) JOIN revised USING (contest)
