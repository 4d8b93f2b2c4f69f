-- uses: comparator_means
SELECT level, label, year, max(value) AS value
FROM (FROM comparator_means UNION ALL BY NAME
      SELECT level, label, unnest(range(2018, 2024))::INT AS year
      FROM comparator_means WHERE level = 'country')
WHERE year BETWEEN 2018 AND 2023
GROUP BY ALL
