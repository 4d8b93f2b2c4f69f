-- uses: spending_rows, indicator_panel
WITH rounded AS (
    SELECT s.country_code, country, region, gavi, year,
           printf('%.0f', lcu * 1000)::DOUBLE / 1000 AS lcu,
           printf('%.0f', usd * 1000)::DOUBLE / 1000 AS usd
    FROM (SELECT DISTINCT * EXCLUDE (year, type, amount, updated_at) FROM spending_rows) s
    LEFT JOIN indicator_panel i ON i.country_code = raw_code
)
SELECT *,
       CASE WHEN lcu IS NULL THEN 0 WHEN lcu <= 95 THEN 1 WHEN lcu <= 105 THEN 3 ELSE 5 END AS band
FROM rounded
