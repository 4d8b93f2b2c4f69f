-- uses: coverage_rows
SELECT country_code, year, percentage, targetnumber FROM coverage_rows
