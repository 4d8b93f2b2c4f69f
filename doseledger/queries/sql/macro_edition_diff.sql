-- uses: edition_values
WITH compared AS (
    SELECT country_code, subject_code, year,
           max(value) FILTER (edition = 1) AS old_value,
           max(value) FILTER (edition = 2) AS new_value
    FROM edition_values GROUP BY ALL HAVING max(edition) = 2
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
               ELSE 'revised' END AS change,
       new_value / nullif(old_value, 0) AS ratio
FROM compared
WHERE (old_value IS NULL) <> (new_value IS NULL)
   OR abs(new_value - old_value) > 1e-9 * greatest(abs(old_value), abs(new_value))
