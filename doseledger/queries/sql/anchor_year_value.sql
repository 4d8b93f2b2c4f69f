-- uses: group_mean
SELECT *, max(amount) FILTER (year = 2024) OVER (PARTITION BY country_code, type) AS anchor
FROM group_mean
