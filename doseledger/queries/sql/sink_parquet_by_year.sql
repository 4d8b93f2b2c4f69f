-- uses: scan_parquet
SELECT * FROM scan_parquet
