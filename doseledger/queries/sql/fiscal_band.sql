-- uses: fiscal_steps
SELECT country_code, year, lcu,
       CASE WHEN lcu IS NULL THEN 0 WHEN printf('%.0f', lcu * 1000)::DOUBLE <= 95000 THEN 1
            WHEN printf('%.0f', lcu * 1000)::DOUBLE <= 105000 THEN 3 ELSE 5 END AS band
FROM fiscal_steps
WHERE year >= 2023
