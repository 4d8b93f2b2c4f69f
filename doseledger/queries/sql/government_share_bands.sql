-- uses: spending_pairs
SELECT country_code, country, region, gavi, year, tev, gev, share_pct, band FROM spending_pairs
