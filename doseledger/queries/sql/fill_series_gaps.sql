-- uses: edition_values
WITH series AS (SELECT * FROM edition_values WHERE edition = 1),
known AS (SELECT * FROM series WHERE value IS NOT NULL)
SELECT s.country_code, s.subject_code, s.year, s.value,
       p.value AS forward_value, n.value AS backward_value,
       coalesce(s.value, p.value + (n.value - p.value) * (s.year - p.year) / (n.year - p.year))
           AS interpolated
FROM series s
ASOF LEFT JOIN known p
  ON p.country_code = s.country_code AND p.subject_code = s.subject_code AND p.year <= s.year
ASOF LEFT JOIN known n
  ON n.country_code = s.country_code AND n.subject_code = s.subject_code AND n.year >= s.year
