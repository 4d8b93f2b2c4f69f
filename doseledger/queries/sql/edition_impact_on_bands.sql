-- uses: edition_values, macro_edition_merge
WITH panels AS (
    SELECT side, country_code, year,
           (avg(value) FILTER (subject_code = 'GGX_NGDP')
            - (avg(value) FILTER (subject_code = 'GGXONLB_NGDP')
               - avg(value) FILTER (subject_code = 'GGXCNL_NGDP'))) / 100
           * avg(value) FILTER (subject_code = 'NGDPRPC') + 0 AS spent
    FROM (SELECT 'old' AS side, * FROM edition_values WHERE edition = 1
          UNION ALL BY NAME SELECT 'new' AS side, * FROM macro_edition_merge)
    WHERE year >= 2023 AND value IS NOT NULL AND country_code IN (SELECT iso FROM macro_update)
    GROUP BY ALL
), indexed AS (
    SELECT *, first_value(spent) OVER (PARTITION BY side, country_code ORDER BY year) AS base,
           printf('%.0f', nullif(100 * (spent / base), 'NaN') * 1000)::DOUBLE / 1000 AS lcu,
           CASE WHEN lcu <= 95 THEN 1 WHEN lcu <= 105 THEN 3 WHEN lcu > 105 THEN 5 END AS band
    FROM panels
)
SELECT country_code, year,
       max(lcu) FILTER (side = 'old') AS old_lcu, max(lcu) FILTER (side = 'new') AS new_lcu,
       coalesce(max(band) FILTER (side = 'old'), 0) AS old_band,
       coalesce(max(band) FILTER (side = 'new'), 0) AS new_band, old_band <> new_band AS moved
FROM indexed
GROUP BY country_code, year
