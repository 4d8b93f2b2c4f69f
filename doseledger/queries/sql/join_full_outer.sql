-- uses: pivot_mean
SELECT country_code, year, tev, gev, teri, geri,
       if(isnan(current_gni_usd), NULL, current_gni_usd) AS current_gni_usd
FROM pivot_mean FULL JOIN gni_current USING (country_code, year)
