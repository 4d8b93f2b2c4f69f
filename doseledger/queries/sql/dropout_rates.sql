-- uses: coverage_rows
WITH units AS (
    SELECT country_code, year, coverage_category, district_id,
           max(percentage) FILTER (vaccinecode = 'DTPCV1') AS dtp1,
           max(percentage) FILTER (vaccinecode = 'DTPCV3') AS dtp3,
           100 * ((dtp1 - dtp3) / dtp1) AS dropout_pct
    FROM coverage_rows
    WHERE country_code IS NOT NULL AND coverage_category IS NOT NULL
    GROUP BY country_code, year, coverage_category, district_id
    HAVING dtp1 > 0 AND dtp3 IS NOT NULL
)
SELECT *, CASE WHEN district_id IS NOT NULL THEN rank() OVER districts END AS district_rank
FROM units
WINDOW districts AS (PARTITION BY country_code, year, coverage_category, district_id IS NULL
                     ORDER BY dropout_pct DESC)
