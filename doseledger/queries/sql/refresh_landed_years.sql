-- uses: landed_records
SELECT source_table, year, feed_id, run_no, count(*) AS n_records, sum(value) AS value_sum
FROM landed_records
GROUP BY source_table, year, feed_id, run_no
QUALIFY run_no = max(run_no) OVER (PARTITION BY source_table, year, feed_id)
