-- uses: per_infant_means
SELECT * EXCLUDE (tev_sum, tev_count) FROM per_infant_means
