-- uses: report_figures, report_all
SELECT metric, level, label,
       row_number() OVER (PARTITION BY metric, level ORDER BY label) AS label_no,
       coalesce(list(year ORDER BY year) FILTER (year IS NOT NULL), []) AS years,
       coalesce(list(value ORDER BY year) FILTER (year IS NOT NULL), []) AS year_values
FROM (SELECT DISTINCT metric, level, label FROM report_figures)
LEFT JOIN report_all USING (metric, level, label)
GROUP BY metric, level, label
