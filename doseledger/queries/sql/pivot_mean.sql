-- uses: group_mean
SELECT *
FROM (SELECT * FROM group_mean WHERE amount IS NOT NULL)
PIVOT (avg(amount) FOR type IN ('TEV' AS tev, 'GEV' AS gev, 'TERI' AS teri, 'GERI' AS geri))
