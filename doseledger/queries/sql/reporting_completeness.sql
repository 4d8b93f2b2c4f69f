-- uses: fact_rows
WITH facts AS (
    SELECT *, CASE WHEN measure IS NOT NULL AND year BETWEEN 2018 AND 2025 THEN year END AS reported
    FROM fact_rows
    WHERE entity IS NOT NULL AND source_table IN ('spending', 'populations', 'finance', 'coverage')
), summaries AS (
    SELECT entity AS country_code, source_table, count(details) AS n_rows,
           count(DISTINCT reported)::INT AS n_years, max(reported) AS last_year,
           list_sort(list_distinct(list(reported) || [2017, 2026])) AS marks
    FROM (SELECT entity, unnest(['spending', 'populations', 'finance', 'coverage']) AS source_table
          FROM (SELECT DISTINCT entity FROM facts))
    LEFT JOIN facts USING (entity, source_table)
    GROUP BY ALL
)
SELECT * EXCLUDE (marks),
       list_max([marks[i + 1] - marks[i] - 1 FOR i IN range(1, len(marks))]) AS longest_gap
FROM summaries
