-- uses: pivot_mean
SELECT country_code, year, 'TEV' AS scope, tev AS te, gev AS ge FROM pivot_mean
UNION ALL
SELECT country_code, year, 'TERI', teri, geri FROM pivot_mean
