-- uses: per_infant_rows
SELECT raw_code AS country_code, p.year, type, amount, infants,
       if(isnan(current_gni_usd), NULL, current_gni_usd) AS current_gni_usd
FROM per_infant_rows p LEFT JOIN gni_current g ON g.country_code = raw_code AND g.year = p.year
