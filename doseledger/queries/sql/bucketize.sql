-- uses: select_columns
SELECT *, CASE WHEN percentage IS NULL THEN 0 WHEN percentage <= 50 THEN 1
               WHEN percentage <= 80 THEN 2 WHEN percentage <= 90 THEN 3 ELSE 4 END AS band
FROM select_columns
