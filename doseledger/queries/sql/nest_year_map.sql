-- uses: comparator_means, densify_years
SELECT level, label,
       coalesce(list(year ORDER BY year) FILTER (year IS NOT NULL), []) AS years,
       coalesce(list(value ORDER BY year) FILTER (year IS NOT NULL), []) AS year_values
FROM (SELECT DISTINCT level, label FROM comparator_means)
LEFT JOIN densify_years USING (level, label)
GROUP BY level, label
