-- uses: spending_rows
SELECT s.*, printf('%.0f', if(isnan(b.bop), NULL, b.bop) * 1000)::DOUBLE AS thousandths
FROM spending_rows s LEFT JOIN bop b ON b.name = raw_name AND b.year = s.year
WHERE raw_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY raw_name, s.year) > 1
