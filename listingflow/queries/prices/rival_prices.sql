-- Uses: sightings
WITH seen AS (
    SELECT row_id, source, price, contest, scraped_at FROM sightings WHERE comparable
), quotes AS (
    FROM seen QUALIFY row_id = max(row_id) OVER (PARTITION BY contest, source, scraped_at)
), asked AS (
    SELECT s.row_id, contest, s.scraped_at, o.source
    FROM seen s JOIN (SELECT DISTINCT contest, source FROM seen) o USING (contest)
    WHERE o.source <> s.source
), rivals AS (
    SELECT a.row_id, q.row_id AS rival_row_id, q.source AS rival_source, q.price AS rival_price
    FROM asked a ASOF JOIN quotes q
      ON q.contest = a.contest AND q.source = a.source AND a.scraped_at >= q.scraped_at
    WHERE q.scraped_at >= a.scraped_at - INTERVAL 168 HOURS
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY q.price, q.row_id) = 1
)
SELECT row_id, source, price, rival_row_id, rival_source, rival_price, rival_price < price AS undercut
FROM seen LEFT JOIN rivals USING (row_id)
