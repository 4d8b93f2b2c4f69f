-- uses: spending_pairs
SELECT raw_code AS country_code, year, raw_name AS country, raw_region AS region, raw_gavi AS gavi,
       tev, gev
FROM spending_pairs
