-- uses: landed_records
SELECT feed_id, source_table, year, entity, code, value,
       count(*) FILTER (run_no = 1) AS n_old, count(*) FILTER (run_no = 2) AS n_new
FROM (SELECT * FROM landed_records WHERE run_no IN (1, 2)
      QUALIFY count(DISTINCT run_no) OVER (PARTITION BY feed_id, source_table, year) = 2)
GROUP BY ALL
HAVING n_old <> n_new
