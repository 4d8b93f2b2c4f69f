-- uses: spending_rows
SELECT raw_code AS country_code, year, type, amount
FROM spending_rows
WHERE type IN ('TEV', 'GEV', 'TERI', 'GERI')
