-- uses: country_year_mart
WITH measures AS (
    SELECT country_code, year, measure, value FROM country_year_mart
    UNPIVOT INCLUDE NULLS (value FOR measure IN (dtp3, gni, gov_share, per_infant))
), pairs AS (
    SELECT year, a.measure AS measure_a, b.measure AS measure_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM measures a JOIN measures b USING (country_code, year) WHERE a.measure < b.measure
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
              (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY year, measure_a, measure_b ORDER BY x NULLS LAST),
           by_y AS (PARTITION BY year, measure_a, measure_b ORDER BY y NULLS LAST)
)
SELECT year, measure_a, measure_b, count(x) AS n_countries,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
           AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(rank_x, rank_y) FILTER (x IS NOT NULL) END
           AS spearman
FROM ranked
GROUP BY year, measure_a, measure_b
