-- uses: report_figures
-- 232792560000 is a common denominator: 1000 times the least common multiple of 1 to 22.
WITH every_year AS (
    SELECT *, unnest(years)::INT AS year
    FROM (SELECT DISTINCT metric, years, level, label FROM report_figures WHERE level = 'country')
), sums AS (
    SELECT metric, level, label, year, sum(numerator) AS rough,
           sum(try_cast(numerator AS HUGEINT) * 232792560000 // nullif(denominator, 0)) AS top,
           count(numerator)::HUGEINT * 232792560000 AS bottom
    FROM (FROM report_figures UNION ALL BY NAME FROM every_year)
    WHERE list_contains(years, year)
    GROUP BY ALL
)
SELECT metric, level, label, year,
       CASE WHEN isfinite(rough)
            THEN printf('%.2f', (top // gcd(top, bottom)) / (bottom // gcd(top, bottom)))::DOUBLE
            ELSE if(isnan(rough), NULL, rough) END AS value
FROM sums
