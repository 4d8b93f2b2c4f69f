-- uses: coverage_rows
WITH districts AS (
    SELECT country_code, year, vaccinecode, district_id, max(percentage) AS figure
    FROM coverage_rows
    WHERE coverage_category = 'ADMIN' AND district_id IS NOT NULL AND country_code IS NOT NULL
      AND vaccinecode IS NOT NULL AND percentage IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (SELECT country_code, year, vaccinecode, count(*) AS n_districts,
             quantile_cont(figure, 0.1) AS p10, quantile_cont(figure, 0.5) AS p50,
             quantile_cont(figure, 0.9) AS p90, avg((figure >= 80)::INT) AS share_at_80
      FROM districts GROUP BY ALL)
LEFT JOIN (SELECT country_code, year, vaccinecode, avg(percentage) AS national_estimate
           FROM coverage_rows WHERE coverage_category = 'WUENIC' AND district_id IS NULL
           GROUP BY ALL) USING (country_code, year, vaccinecode)
