-- uses: country_year_mart
WITH fits AS (
    SELECT region, count(*) AS n_rows, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
           regr_r2(y, x) AS r2, count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS usable
    FROM (SELECT region, ln(gni) AS x, ln(per_infant) AS y FROM country_year_mart
          WHERE region IS NOT NULL AND per_infant IS NOT NULL AND gni > 0)
    GROUP BY region
)
SELECT region, n_rows, if(usable, a, NULL) AS intercept, if(usable, b, NULL) AS elasticity,
       if(usable, r2, NULL) AS r_squared
FROM fits
