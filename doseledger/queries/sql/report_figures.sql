-- uses: per_infant_means, protection_rows, fiscal_bands, health_budget_matrix, spending_pairs
-- Every row that a report averages, once per level, with its measure as an exact fraction.
WITH figures AS (
    SELECT 'vaccine_spent' AS metric, range(2018, 2024) AS years, country, region, gavi, year,
           tev_sum AS numerator, tev_count * 1000 AS denominator
    FROM per_infant_means
    UNION ALL
    SELECT 'bop', range(2018, 2024), country, region, gavi, year, thousandths, 1000
    FROM protection_rows
    UNION ALL
    SELECT 'usd', range(2023, 2030), country, region, gavi, year, round(usd * 1000), 1000
    FROM fiscal_bands
    UNION ALL
    SELECT 'gghed_gge', range(2018, 2022), country, region, gavi, year,
           printf('%.0f', gghed_gge * 1000)::DOUBLE, 1000
    FROM health_budget_matrix
    JOIN (SELECT DISTINCT country_code, country, region, gavi, year FROM budget_rows)
    USING (country, year)
    UNION ALL
    SELECT 'fin_sus', range(2018, 2024), country, region, gavi, year, hundredths, 100
    FROM spending_pairs
)
SELECT *
FROM (SELECT *, unnest(['region', 'gavi', 'country']) AS level,
             unnest([region, gavi, country]) AS label FROM figures)
WHERE label IS NOT NULL
