-- Uses: price_steps
SELECT *, 1 - price / previous_price AS drop_share FROM price_steps WHERE 10 * price <= 9 * previous_price
