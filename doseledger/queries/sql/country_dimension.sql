-- uses: spending_rows
SELECT raw_code AS country_code,
       last(country ORDER BY year, updated_at, country) FILTER (country IS NOT NULL) AS country,
       last(region ORDER BY year, updated_at, region) FILTER (region IS NOT NULL) AS region,
       last(gavi ORDER BY year, updated_at, gavi) FILTER (gavi IS NOT NULL) AS gavi,
       min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT [country, region, gavi]) AS n_label_sets
FROM spending_rows
WHERE raw_code IS NOT NULL
GROUP BY raw_code
