-- uses: scan_parquet
SELECT * REPLACE (coalesce(value, 0) AS value) FROM scan_parquet
