-- uses: protection_rows, fiscal_steps
SELECT p.country_code, country, region, gavi, p.year, thousandths / 1000 AS bop,
       printf('%.0f', f.lcu * 1000)::DOUBLE / 1000 AS lcu, count(*) AS n_rows
FROM protection_rows p
LEFT JOIN fiscal_steps f ON f.country_code = raw_code AND f.year = p.year AND f.year = 2024
GROUP BY ALL
