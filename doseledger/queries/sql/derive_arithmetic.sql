-- uses: coverage_rows
SELECT country_code, year, percentage / 100 * targetnumber AS reached,
       targetnumber - reached AS missed
FROM coverage_rows
