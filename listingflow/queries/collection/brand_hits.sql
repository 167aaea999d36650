-- For each distinct card title, the listed spelling that it names first and the text after that.
WITH places AS (
    SELECT name, spelling, brand, unnest(generate_series(1, length(name))) AS start
    FROM (SELECT DISTINCT name FROM cards)
    JOIN brand_names ON spelling <> '' AND contains(lower(name), lower(spelling))
)
SELECT name, spelling, brand, substr(name, start + length(spelling)) AS rest
FROM places
WHERE lower(substr(name, start, length(spelling))) = lower(spelling)
  AND NOT regexp_matches(left(name, start - 1), '\w$')
  AND NOT regexp_matches(rest, '^\w')
QUALIFY row_number() OVER (
    PARTITION BY name ORDER BY start, length(spelling) DESC, spelling, brand
) = 1
