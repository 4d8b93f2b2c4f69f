-- uses: spending_rows
SELECT raw_code AS country_code, type, year, avg(amount) AS amount
FROM spending_rows
WHERE raw_code IS NOT NULL AND type IS NOT NULL
GROUP BY raw_code, type, year
