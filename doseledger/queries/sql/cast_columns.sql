-- uses: edition_cells
SELECT country_code, subject_code, year, cell FROM edition_cells WHERE edition = 2
