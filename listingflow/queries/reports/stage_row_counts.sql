-- Uses: cheapest_offer
WITH totals AS (
    SELECT count(*) AS raw, count(*) FILTER (status <> 'missing') AS complete,
           count(*) FILTER (status = 'kept') AS priced, (SELECT count(*) FROM cheapest_offer) AS kept
    FROM parse_price
), stages AS (
    SELECT unnest(['missing', 'unparsed', 'duplicates', 'total']) AS stage,
           unnest([raw, complete, priced, raw]) AS rows_in,
           unnest([complete, priced, kept, kept]) AS rows_out
    FROM totals
)
SELECT *, rows_in - rows_out AS rows_removed,
       round_even(1000 * rows_removed / nullif(rows_in, 0), 0) / 10 AS removed_pct
FROM stages
