-- uses: spending_rows
SELECT t.* EXCLUDE (type, amount, updated_at), t.amount AS tev, g.amount AS gev,
       CASE WHEN tev <> 0 THEN gev / tev WHEN tev = 0 AND gev <> 0 THEN 0 END AS fraction,
       printf('%.0f', fraction * 10000)::DOUBLE AS hundredths, hundredths / 100 AS share_pct,
       CASE WHEN fraction IS NULL THEN 0 WHEN fraction <= 0.2 THEN 1 WHEN fraction <= 0.4 THEN 2
            WHEN fraction <= 0.6 THEN 3 WHEN fraction <= 0.8 THEN 4 ELSE 5 END AS band,
       greatest(t.updated_at, g.updated_at) AS paired_at
FROM spending_rows t
JOIN spending_rows g ON g.raw_code = t.raw_code AND g.year = t.year
WHERE t.type = 'TEV' AND g.type = 'GEV'
