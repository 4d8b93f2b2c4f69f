-- uses: fiscal_steps
SELECT country_code, year, primary_share, real_per_capita, nominal_per_capita, coefficient,
       rebased, fx, anchor_fx, usd
FROM fiscal_steps
