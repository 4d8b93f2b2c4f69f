-- uses: spending_pairs
SELECT raw_code AS country_code, year, tev, gev, fraction, band FROM spending_pairs
