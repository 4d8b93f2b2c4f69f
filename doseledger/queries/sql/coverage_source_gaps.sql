-- uses: coverage_rows
SELECT *, greatest(abs(administrative - estimated), abs(official - estimated)) AS gap
FROM (SELECT country_code, year, vaccinecode, coverage_category, percentage FROM coverage_rows
      WHERE district_id IS NULL AND percentage >= 0)
PIVOT (max(percentage) FOR coverage_category IN (
    'WUENIC' AS estimated, 'ADMIN' AS administrative, 'OFFICIAL' AS official))
WHERE country_code IS NOT NULL AND vaccinecode IS NOT NULL AND gap > 10
