-- uses: spending_rows
SELECT country_code, country, region, gavi, year FROM spending_rows
