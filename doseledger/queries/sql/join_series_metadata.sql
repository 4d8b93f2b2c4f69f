-- uses: edition_cells
SELECT country_code, subject_code, last_observed, year, cell FROM edition_cells WHERE edition = 1
