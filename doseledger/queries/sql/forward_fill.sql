-- uses: group_mean
SELECT *, arg_max(amount, year) OVER (PARTITION BY country_code, type ORDER BY year) AS filled
FROM group_mean
