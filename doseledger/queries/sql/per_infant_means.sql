-- uses: per_infant_rows
WITH means AS (
    SELECT country, year, nullif(sum(thousandths) FILTER (type = 'TEV'), 'NaN') AS tev_sum,
           count(thousandths) FILTER (type = 'TEV') AS tev_count,
           tev_sum / tev_count / 1000 AS tev_per_infant,
           nullif(avg(thousandths) FILTER (type = 'TERI'), 'NaN') / 1000 AS teri_per_infant
    FROM per_infant_rows GROUP BY country, year
)
SELECT country_code, country, region, gavi, year, tev_per_infant, teri_per_infant,
       if(isnan(current_gni_usd), NULL, current_gni_usd) AS current_gni_usd,
       if(isnan(constant_gni_2015_usd), NULL, constant_gni_2015_usd) AS constant_gni_2015_usd,
       tev_sum, tev_count
FROM (SELECT DISTINCT country_code, country, region, gavi FROM per_infant_rows)
JOIN means USING (country)
LEFT JOIN gni_current USING (country_code, year)
LEFT JOIN gni_constant USING (country_code, year)
WHERE coalesce(tev_per_infant, teri_per_infant) IS NOT NULL
  AND tev_per_infant IS DISTINCT FROM 0 AND teri_per_infant IS DISTINCT FROM 0
