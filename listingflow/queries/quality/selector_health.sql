-- Uses: listing_assemble
WITH fields AS (
    SELECT a.source, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
           unnest(['name', 'price', 'rating', 'reviews_count', 'url', 'image']) AS field,
           unnest([a.name, a.price, a.rating, a.reviews_count, a.url, a.image]) AS found
    FROM listing_assemble a JOIN keyed_cards USING (crawl_id, page_no, card_pos)
), daily AS (
    SELECT source, fetch_date, field, count(*) AS card_count, count(nullif(found, '')) AS filled
    FROM fields GROUP BY ALL
)
SELECT d.*, d.filled / d.card_count AS fill_rate, sum(e.filled) / sum(e.card_count) AS usual_rate,
       coalesce(fill_rate < usual_rate / 2, false) AS alert
FROM daily d LEFT JOIN daily e
  ON e.source = d.source AND e.field = d.field AND d.fetch_date - e.fetch_date BETWEEN 1 AND 7
GROUP BY d.source, d.fetch_date, d.field, d.card_count, d.filled
