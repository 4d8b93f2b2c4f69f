-- uses: edition_values
SELECT country_code, subject_code, year, value, edition
FROM edition_values
QUALIFY edition = max(edition) OVER (PARTITION BY country_code, subject_code) AND value IS NOT NULL
