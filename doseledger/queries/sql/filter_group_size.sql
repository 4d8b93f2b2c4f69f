-- uses: spending_rows
SELECT raw_name AS country, year, type, amount
FROM spending_rows
WHERE raw_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY raw_name, year) > 1
