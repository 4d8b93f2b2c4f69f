-- uses: coverage_rows
WITH districts AS (
    SELECT country_code, year, district_id,
           max(printf('%.0f', ((100 - percentage) / 100) * targetnumber)::DOUBLE) AS children
    FROM coverage_rows
    WHERE vaccinecode = 'DTPCV1' AND coverage_category = 'ADMIN' AND country_code IS NOT NULL
      AND district_id IS NOT NULL AND percentage >= 0 AND targetnumber > 0
    GROUP BY ALL HAVING children > 0
), ranked AS (
    SELECT *, sum(children) OVER (PARTITION BY country_code, year) AS total,
           sum(children) OVER (PARTITION BY country_code, year ORDER BY children DESC, district_id)
           - children AS ahead
    FROM districts
)
SELECT country_code, year, sum(children) AS zerodose, count(*) AS n_districts,
       count(*) FILTER (ahead < total / 2) AS n_priority_districts
FROM ranked
GROUP BY ALL
