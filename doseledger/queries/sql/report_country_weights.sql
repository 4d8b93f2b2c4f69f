-- uses: report_figures
SELECT metric, region, year, country, count(*)::DOUBLE AS n_figures,
       count(*) / sum(count(*)) OVER cell AS weight,
       nullif(count(country), 0) / avg(nullif(count(country), 0)) OVER cell AS overweight
FROM report_figures
WHERE level = 'region' AND numerator IS NOT NULL AND list_contains(years, year)
GROUP BY metric, region, year, country
WINDOW cell AS (PARTITION BY metric, region, year)
