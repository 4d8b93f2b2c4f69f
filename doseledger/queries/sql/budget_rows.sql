-- uses: spending_rows, infant_rows, finance_rows
SELECT country_code, country, region, gavi, year, type, indcode,
       printf('%.0f', amount * 1000)::DOUBLE::HUGEINT AS spent,
       printf('%.0f', value * 1000)::DOUBLE::HUGEINT AS financed,
       printf('%.0f', infants * 1000)::DOUBLE / 1000 AS infants
FROM spending_rows
LEFT JOIN infant_rows USING (raw_code, year)
LEFT JOIN finance_rows USING (raw_code, year)
WHERE type IN ('TEV', 'GEV', 'TERI', 'GERI')
