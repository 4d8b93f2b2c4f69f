-- uses: zero_dose_rows
SELECT country_code, year, percentage, targetnumber, zerodose FROM zero_dose_rows WHERE year = 2022
