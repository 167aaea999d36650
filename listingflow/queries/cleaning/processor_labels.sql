-- The family label, if any, of every processor text that is recorded or found in a title.
-- Uses: recover_processor
SELECT text,
    CASE
        WHEN regexp_matches(t, 'apple m1($|[^\pL\pN_])') THEN 'Apple M1'
        WHEN regexp_matches(t, 'apple m2($|[^\pL\pN_])') THEN 'Apple M2'
        WHEN regexp_matches(t, 'apple m3($|[^\pL\pN_])') THEN 'Apple M3'
        WHEN contains(t, 'apple m4 pro') THEN 'Apple M4 Pro'
        WHEN regexp_matches(t, 'apple m4($|[^\pL\pN_])') THEN 'Apple M4'
        WHEN regexp_matches(t, 'apple m5($|[^\pL\pN_])') THEN 'Apple M5'
        ELSE coalesce(
            'Intel Core Ultra ' || list_max(regexp_extract_all(t, 'intel core ultra ([579])', 1)),
            'Intel Core Ultra ' || list_max(regexp_extract_all(t, 'ultra ([579])', 1)),
            'Intel Core i' || list_max(regexp_extract_all(t, 'core i([3579])', 1)),
            CASE
                WHEN regexp_matches(t, 'intel core [79]($|[^\pL\pN_])') THEN 'Intel Core 7/9'
                WHEN regexp_matches(t, 'intel core 5($|[^\pL\pN_])') THEN 'Intel Core 5'
                WHEN contains(t, 'ryzen ai max') THEN 'AMD Ryzen AI MAX'
            END,
            'AMD Ryzen ' || list_max(regexp_extract_all(t, 'ryzen (ai )?([3579])', 2)),
            CASE
                WHEN contains(t, 'intel celeron') THEN 'Intel Celeron'
                WHEN contains(t, 'intel pentium') THEN 'Intel Pentium'
                WHEN regexp_matches(t, 'intel n\d{3}') THEN 'Intel N-series'
                WHEN contains(t, 'snapdragon') THEN 'Snapdragon X'
                WHEN regexp_matches(t, 'amd a[0-9]') THEN 'AMD A-series'
            END
        )
    END AS label,
    coalesce(label, regexp_replace(text, '^\s+|\s+$', '', 'g')) AS family
FROM (
    SELECT processor AS text, lower(regexp_replace(processor, '\s+', ' ', 'g')) AS t
    FROM (SELECT processor FROM raw_listings UNION SELECT processor FROM recover_processor)
)
