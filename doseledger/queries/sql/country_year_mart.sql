-- uses: spending_rows, country_dimension, infant_rows, coverage_rows
SELECT country_code, year, region, gavi, tev, gev, teri, geri, infants, gni, dtp3,
       CASE WHEN tev > 0 AND infants > 0 THEN tev / infants END AS per_infant,
       CASE WHEN tev > 0 AND gev >= 0 THEN gev / tev END AS gov_share
FROM (SELECT raw_code AS country_code, year,
             avg(amount) FILTER (type = 'TEV') AS tev, avg(amount) FILTER (type = 'GEV') AS gev,
             avg(amount) FILTER (type = 'TERI') AS teri, avg(amount) FILTER (type = 'GERI') AS geri
      FROM spending_rows GROUP BY raw_code, year)
JOIN country_dimension USING (country_code)
LEFT JOIN (SELECT raw_code AS country_code, year, avg(infants) AS infants
           FROM infant_rows GROUP BY ALL) USING (country_code, year)
LEFT JOIN (SELECT country_code, year,
                  avg(if(isnan(constant_gni_2015_usd), NULL, constant_gni_2015_usd)) AS gni
           FROM gni_constant GROUP BY ALL) USING (country_code, year)
LEFT JOIN (SELECT country_code, year, avg(percentage) AS dtp3 FROM coverage_rows
           WHERE vaccinecode = 'DTPCV3' AND coverage_category = 'WUENIC' AND district_id IS NULL
           GROUP BY ALL) USING (country_code, year)
