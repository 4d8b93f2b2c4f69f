-- uses: edition_cells
SELECT country_code, subject_code, year, cell, value FROM edition_cells WHERE edition = 1
