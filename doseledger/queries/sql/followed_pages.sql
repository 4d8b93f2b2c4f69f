-- uses: logged_pages
WITH RECURSIVE answers AS (
    SELECT feed_id, run_no, source_table, year, skip_rows, min(page_id) AS page_id,
           arg_min(len(records), page_id) AS n_records
    FROM logged_pages WHERE records IS NOT NULL GROUP BY ALL
), walk AS (
    SELECT * FROM answers WHERE skip_rows = 0
    UNION ALL
    SELECT a.* FROM answers a JOIN walk w USING (feed_id, run_no, source_table, year)
    WHERE w.n_records > 0 AND a.skip_rows = w.skip_rows + w.n_records
)
SELECT *, min(n_records) OVER (PARTITION BY feed_id, run_no, source_table, year) = 0 AS complete
FROM walk
