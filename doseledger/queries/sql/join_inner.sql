-- uses: pivot_mean, pivot_mean_fill
SELECT * FROM pivot_mean JOIN pivot_mean_fill USING (country_code, year)
