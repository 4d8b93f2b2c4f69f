-- uses: edition_cells
WITH figures (country_code, year, code, value) AS (
    SELECT country, year, 'spending.' || type, value_transformed FROM spending
    UNION ALL
    SELECT country, year, 'finance.' || indcode, value FROM finance
    UNION ALL
    SELECT country, year, 'coverage.' || coverage_category || '.' || vaccinecode, percentage
    FROM coverage WHERE district_id IS NULL
    UNION ALL
    SELECT country_code, year, 'macro.' || subject_code, value FROM edition_cells WHERE edition = 1
), means AS (
    SELECT country_code, year, code, avg(value) AS mean
    FROM figures
    WHERE country_code IS NOT NULL AND code IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT country_code, year, list(code ORDER BY code) AS codes,
       list(mean ORDER BY code) AS code_values, count(*)::INT AS n_codes
FROM means
GROUP BY ALL
