-- uses: fiscal_steps
SELECT country_code, year, ggx_ngdp, ggxonlb_ngdp, ggxcnl_ngdp, primary_share FROM fiscal_steps
