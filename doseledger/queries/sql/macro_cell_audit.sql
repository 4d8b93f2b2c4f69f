-- uses: edition_cells
SELECT subject_code, year,
       count(*) FILTER (value IS NOT NULL AND cell <> '--') AS n_numbers,
       count(*) FILTER (cell = '--') AS n_dashes,
       count(*) FILTER (coalesce(cell, '') IN ('', 'n/a', 'NA')) AS n_missing,
       count(*) - n_numbers - n_dashes - n_missing AS n_invalid,
       min(cell) FILTER (value IS NULL AND cell NOT IN ('', 'n/a', 'NA')) AS first_invalid
FROM edition_cells
WHERE edition = 1
GROUP BY subject_code, year
