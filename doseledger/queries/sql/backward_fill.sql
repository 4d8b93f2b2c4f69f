-- uses: group_mean
SELECT *, arg_min(amount, year) OVER (PARTITION BY country_code, type ORDER BY year DESC) AS filled
FROM group_mean
