-- Uses: family_counts
SELECT spec, (row_number() OVER (PARTITION BY spec ORDER BY listings DESC, family))::INT AS place,
       family, listings, count(*) OVER (PARTITION BY spec) AS families,
       greatest(families - if(spec = 'gpu', 10, 12), 0) AS more_families
FROM family_counts
QUALIFY place <= if(spec = 'gpu', 10, 12)
