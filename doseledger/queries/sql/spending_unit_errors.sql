-- uses: spending_rows
WITH judged AS (
    SELECT raw_code AS country_code, type, year, amount AS value,
           median(amount) OVER series AS median_value, amount / median_value AS ratio
    FROM spending_rows
    WHERE raw_code IS NOT NULL AND type IS NOT NULL AND amount > 0
    WINDOW series AS (PARTITION BY raw_code, type)
    QUALIFY count(*) OVER series >= 4
)
SELECT *, count(*) AS n_rows FROM judged WHERE ratio > 10 OR ratio < 0.1 GROUP BY ALL
