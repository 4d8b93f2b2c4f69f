-- uses: fiscal_steps
SELECT country_code, year, ngdprpc, ngdppc, real_per_capita, nominal_per_capita FROM fiscal_steps
