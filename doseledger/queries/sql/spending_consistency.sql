-- uses: spending_rows
WITH greatest AS (SELECT raw_code, year, type, max(amount) AS amount
                  FROM spending_rows GROUP BY ALL)
SELECT raw_code AS country_code, year, p.type AS part_type, w.type AS whole_type,
       p.amount AS part_value, w.amount AS whole_value,
       CASE WHEN w.amount > 0 THEN p.amount / w.amount END AS ratio
FROM greatest p JOIN greatest w USING (raw_code, year)
WHERE p.amount > w.amount
  AND p.type || '/' || w.type IN ('GEV/TEV', 'GERI/TERI', 'TEV/TERI', 'GEV/GERI')
