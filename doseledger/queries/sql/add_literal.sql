SELECT 'current' AS series, country_code, year,
       if(isnan(current_gni_usd), NULL, current_gni_usd) AS gni_usd
FROM gni_current
UNION ALL
SELECT 'constant', country_code, year, if(isnan(constant_gni_2015_usd), NULL, constant_gni_2015_usd)
FROM gni_constant
