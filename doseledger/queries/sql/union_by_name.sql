SELECT country_code, year, if(isnan(current_gni_usd), NULL, current_gni_usd) AS current_gni_usd,
       if(isnan(constant_gni_2015_usd), NULL, constant_gni_2015_usd) AS constant_gni_2015_usd
FROM (FROM gni_current UNION ALL BY NAME FROM gni_constant)
