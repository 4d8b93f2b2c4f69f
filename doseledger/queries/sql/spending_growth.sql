-- uses: group_mean
SELECT *, CASE WHEN lag(year) OVER series = year - 1
               THEN amount / nullif(lag(amount) OVER series, 0) END AS growth_factor,
       avg(amount) OVER (series RANGE 2 PRECEDING) AS mean_3y,
       nullif(100 * (amount / first_value(amount) OVER series), 'NaN') AS index_to_first
FROM group_mean
WINDOW series AS (PARTITION BY country_code, type ORDER BY year)
