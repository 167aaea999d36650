-- The family label, if any, of every graphics text that is recorded or found in a title.
-- Uses: recover_gpu
SELECT text,
    coalesce(
        'NVIDIA RTX ' || list_max(regexp_extract_all(t, 'rtx ?([2-5]0)[0-9]{2}', 1)) || '-series',
        CASE
            WHEN regexp_matches(t, 'mx ?\d{3}') THEN 'NVIDIA GeForce MX'
            WHEN regexp_matches(t, 'gtx ?\d{4}') THEN 'NVIDIA GTX'
            WHEN regexp_matches(t, 'radeon rx ?\d{4}') THEN 'AMD Radeon RX'
            WHEN regexp_matches(t, 'amd radeon (graphics|r[0-9]|8\d{3})|radeon r[0-9] graphics')
                THEN 'AMD Radeon Integrated'
            WHEN contains(t, 'intel arc') THEN 'Intel Arc'
            WHEN contains(t, 'intel iris xe') THEN 'Intel Iris Xe'
            WHEN contains(t, 'intel iris plus') THEN 'Intel Iris Plus'
            WHEN contains(t, 'intel uhd') THEN 'Intel UHD Graphics'
            WHEN contains(t, 'intel hd graphics') THEN 'Intel HD Graphics'
        END
    ) AS label,
    coalesce(label, regexp_replace(text, '^\s+|\s+$', '', 'g')) AS family
FROM (
    SELECT gpu AS text, lower(regexp_replace(gpu, '\s+', ' ', 'g')) AS t
    FROM (SELECT gpu FROM raw_listings UNION SELECT gpu FROM recover_gpu)
)
