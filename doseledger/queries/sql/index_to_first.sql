-- uses: spending_growth
SELECT country_code, type, year, amount, index_to_first AS indexed FROM spending_growth
