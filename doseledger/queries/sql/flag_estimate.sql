-- uses: edition_cells
SELECT country_code, subject_code, year, last_observed,
       last_observed IS NOT NULL AND year > last_observed AS is_estimate
FROM edition_cells
WHERE edition = 2
