-- uses: vaccine_totals
SELECT level, label, CASE WHEN year BETWEEN 2018 AND 2023 THEN year END AS year, count(*) AS n_rows
FROM vaccine_totals
GROUP BY ALL
