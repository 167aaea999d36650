WITH tried AS (
    SELECT row_id, [
        regexp_extract(name, '(?i)NVIDIA\s+GeForce\s+RTX\s*\d{4}\s*(Ti|Super)?'),
        regexp_extract(name, '(?i)NVIDIA\s+GeForce\s+GTX\s*\d{4}\s*(Ti)?'),
        regexp_extract(name, '(?i)NVIDIA\s+GeForce\s+MX\s*\d+'),
        regexp_extract(name, '(?i)GeForce\s+RTX\s*\d{4}\s*(Ti|Super)?'),
        regexp_extract(name, '(?i)RTX\s*\d{4}\s*(Ti|Super)?'),
        regexp_extract(name, '(?i)GTX\s*\d{4}\s*(Ti)?'),
        regexp_extract(name, '(?i)AMD\s+Radeon\s+RX\s*\d{4}[MS]?'),
        regexp_extract(name, '(?i)AMD\s+Radeon\s+(Graphics|\d+\w*)'),
        regexp_extract(name, '(?i)Radeon\s+R[0-9]\s+Graphics'),
        regexp_extract(name, '(?i)Intel\s+Arc\s+\w+'),
        regexp_extract(name, '(?i)Intel\s+Iris\s+Xe\s*(Graphics)?'),
        regexp_extract(name, '(?i)Intel\s+Iris\s+Plus\s*(Graphics)?'),
        regexp_extract(name, '(?i)Intel\s+UHD\s+(Graphics\s*)?\d*'),
        regexp_extract(name, '(?i)Intel\s+HD\s+Graphics\s*\d*')
    ] AS matches,
    list_position([m <> '' FOR m IN matches], true) AS rule_no
    FROM raw_listings
)
SELECT row_id, trim(regexp_replace(matches[rule_no], '\s+', ' ', 'g')) AS gpu, rule_no FROM tried
