-- uses: fiscal_steps
SELECT country_code, year, ngdpdpc, ngdppc, fx, anchor_fx FROM fiscal_steps
