-- uses: edition_cells
SELECT country_code, subject_code, year, cell, replace(cell, ',', '') AS ungrouped
FROM edition_cells
WHERE edition = 1
