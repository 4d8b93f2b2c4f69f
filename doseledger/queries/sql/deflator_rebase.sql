-- uses: fiscal_steps
SELECT country_code, year, ngdp_d, coefficient, rebased FROM fiscal_steps
