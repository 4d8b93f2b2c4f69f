-- uses: edition_cells
SELECT edition, country_code, subject_code, year, avg(value) AS value
FROM edition_cells
GROUP BY ALL
