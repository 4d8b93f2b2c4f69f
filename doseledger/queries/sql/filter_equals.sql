-- uses: infant_rows
SELECT raw_code AS country_code, year, infants FROM infant_rows
