SELECT *, row_number() OVER (ORDER BY country_code NULLS LAST, year NULLS LAST,
                                      current_gni_usd NULLS LAST) AS position
FROM (SELECT country_code, year,
             if(isnan(current_gni_usd), NULL, current_gni_usd) AS current_gni_usd,
             count(*) AS copies FROM gni_current GROUP BY ALL)
