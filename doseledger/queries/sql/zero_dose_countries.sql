-- uses: zero_dose_rows
SELECT country_code, year, avg(zerodose) AS zerodose
FROM zero_dose_rows
WHERE country_code IS NOT NULL AND zerodose IS NOT NULL
GROUP BY ALL
