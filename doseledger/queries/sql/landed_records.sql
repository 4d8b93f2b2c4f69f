-- uses: logged_records, followed_pages
SELECT * REPLACE (skip_rows + record_no AS record_no)
FROM logged_records
WHERE page_id IN (SELECT page_id FROM followed_pages WHERE complete) AND year BETWEEN 2018 AND 2025
