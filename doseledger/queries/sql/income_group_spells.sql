-- uses: spending_rows
WITH yearly AS (
    SELECT raw_code, year, last(gavi ORDER BY updated_at, gavi) AS gavi
    FROM spending_rows WHERE raw_code IS NOT NULL AND gavi IS NOT NULL GROUP BY raw_code, year
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY raw_code ORDER BY year)
              - row_number() OVER (PARTITION BY raw_code, gavi ORDER BY year) AS island
    FROM yearly
)
SELECT raw_code AS country_code, (row_number() OVER in_order)::INT AS spell_no, gavi,
       min(year) AS first_year, max(year) AS last_year, count(*)::INT AS n_years,
       lag(gavi) OVER in_order AS previous_gavi
FROM islands
GROUP BY raw_code, gavi, island
WINDOW in_order AS (PARTITION BY raw_code ORDER BY min(year))
