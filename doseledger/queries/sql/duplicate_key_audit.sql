-- uses: fact_rows
SELECT source_table, entity, year,
       coalesce(array_to_string([coalesce(d, '') FOR d IN details], '|'), '') AS detail,
       count(*) AS n_rows, count(DISTINCT measure) AS n_values,
       min(measure) AS min_value, max(measure) AS max_value
FROM fact_rows
WHERE entity IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
