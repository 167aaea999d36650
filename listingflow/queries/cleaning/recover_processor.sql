WITH tried AS (
    SELECT row_id, [
        regexp_extract(name, '(?i)Apple\s+M[1-5](\s+(Pro|Max|Ultra|Air))?'),
        regexp_extract(name, '(?i)Intel\s+Core\s+Ultra\s+[579]\s+\w+'),
        regexp_extract(name, '(?i)Intel\s+Core\s+i[3579](-|\s)\d{4,5}[A-Z]*'),
        regexp_extract(name, '(?i)(Intel\s+Core\s+i[3579])([-,/|]|\s)', 1),
        regexp_extract(name, '(?i)Intel\s+Core\s+[5-9]\s+\d{3,6}[A-Z]*'),
        regexp_extract(name, '(?i)Intel\s+Core\s+Ultra\s+\d+'),
        regexp_extract(name, '(?i)AMD\s+Ryzen\s+(AI\s+)?[3579]\s+\w+'),
        regexp_extract(name, '(?i)AMD\s+Ryzen\s+AI\s+MAX\+?\s*\d*'),
        regexp_extract(name, '(?i)Ryzen\s+[3579]\s+\w+'),
        regexp_extract(name, '(?i)Intel\s+Celeron\s+\w+'),
        regexp_extract(name, '(?i)Intel\s+Pentium\s+\w+'),
        regexp_extract(name, '(?i)Snapdragon\s+X(\s+\w+)?'),
        regexp_extract(name, '(?i)Intel\s+N\d{3,4}'),
        regexp_extract(name, '(?i)AMD\s+A\d(-|\s)\d+\w*')
    ] AS matches,
    list_position([m <> '' FOR m IN matches], true) AS rule_no
    FROM raw_listings
)
SELECT row_id, trim(regexp_replace(matches[rule_no], '\s+', ' ', 'g')) AS processor, rule_no FROM tried
