-- uses: fiscal_steps, zero_dose_rows
SELECT country_code, year, lcu, usd, targetnumber, percentage AS dtpcv1, zerodose
FROM fiscal_steps
FULL JOIN (SELECT * FROM zero_dose_rows WHERE year = 2022) USING (country_code, year)
