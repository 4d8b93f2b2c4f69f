-- uses: fiscal_steps
SELECT country_code, year, rebased, anchor_fx, usd FROM fiscal_steps
