-- uses: coverage_rows, country_dimension
WITH labelled AS (
    SELECT vaccinecode, coverage_category, year, percentage,
           unnest(['region', 'gavi', 'country']) AS level, unnest([region, gavi, country]) AS label
    FROM coverage_rows JOIN country_dimension USING (country_code)
    WHERE vaccinecode IS NOT NULL AND coverage_category IS NOT NULL
), every_year AS (
    SELECT *, unnest(range(2018, 2024))::INT AS year
    FROM (SELECT DISTINCT * EXCLUDE (year, percentage) FROM labelled WHERE level = 'country')
)
SELECT vaccinecode, coverage_category, level, label, year,
       count(percentage) AS n_values, avg(percentage) AS value
FROM (FROM labelled UNION ALL BY NAME FROM every_year)
WHERE label IS NOT NULL AND year BETWEEN 2018 AND 2023
GROUP BY ALL
